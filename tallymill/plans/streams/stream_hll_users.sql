WITH used AS (
    SELECT region, count(*) AS n, max(25 - length(ltrim(bin(hash % 16777216), '0'))) AS rank
    FROM (SELECT region, ('0x' || sha256(user_id::VARCHAR)[1:8])::BIGINT AS hash FROM user_log)
    WHERE hash IS NOT NULL
    GROUP BY region, hash // 16777216
), sketches AS (
    SELECT
        region,
        sum(n)::BIGINT AS n_events,
        256 - count(*) AS unused,
        0.7213 / (1 + 1.079 / 256) * 65536 / (sum(pow(2, -rank)) + unused) AS raw
    FROM used
    GROUP BY region
)
SELECT region, n_events, CASE WHEN raw <= 2.5 * 256 AND unused > 0 THEN 256 * ln(256 / unused) ELSE raw END AS estimate
FROM sketches
