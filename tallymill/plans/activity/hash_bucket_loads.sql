WITH users AS (
    SELECT user_id::VARCHAR AS text, count(*) AS n FROM user_log WHERE user_id IS NOT NULL GROUP BY user_id
), placed AS (
    SELECT 'sha256' AS scheme, n, list_reduce(
        list_transform(string_split(sha256(text), ''), lambda digit: ('0x' || digit)::INT),
        lambda remainder, digit: (remainder * 16 + digit) % 100
    ) AS bucket_no
    FROM users
    UNION ALL
    SELECT 'length', n, length(text) % 100 FROM users
), buckets AS (
    SELECT unnest(['sha256', 'length']) AS scheme, range::INT AS bucket_no FROM range(100)
)
SELECT scheme, buckets.bucket_no, count(n) AS n_keys, coalesce(sum(n), 0)::BIGINT AS n_rows
FROM buckets LEFT JOIN placed USING (scheme, bucket_no)
GROUP BY ALL
