WITH hashed AS (
    SELECT unnest([ts::DATE::VARCHAR, 'all']) AS period, ('0x' || sha256(user_id::VARCHAR)[1:8])::BIGINT AS hash
    FROM user_log
    WHERE ts IS NOT NULL AND user_id IS NOT NULL
), used AS (
    SELECT period, hash // 16777216 AS register, max(25 - length(ltrim(bin(hash % 16777216), '0'))) AS rank
    FROM hashed
    GROUP BY ALL
), every AS (
    SELECT period, unnest(range(256)) AS register FROM (SELECT period FROM used UNION SELECT 'all')
), sketches AS (
    SELECT
        period,
        list(coalesce(rank, 0)::INT ORDER BY register) AS registers,
        0.7213 / (1 + 1.079 / 256) * 65536 / sum(pow(2, -coalesce(rank, 0))) AS raw,
        256 - count(rank) AS unused
    FROM every LEFT JOIN used USING (period, register)
    GROUP BY period
)
SELECT period, registers, CASE WHEN raw <= 2.5 * 256 AND unused > 0 THEN 256 * ln(256 / unused) ELSE raw END AS estimate
FROM sketches
