WITH items AS (
    SELECT DISTINCT column_name, item
    FROM (SELECT user_id, item_id, session_id FROM user_log) UNPIVOT (item FOR column_name IN (COLUMNS(*)))
), sizes AS (
    SELECT unnest(['user_id', 'item_id', 'session_id']) AS column_name, p, 1 << p AS m
    FROM (VALUES (4), (8), (12), (16)) AS precisions (p)
), used AS (
    SELECT column_name, p, count(*) AS n, max(33 - p - length(ltrim(bin(hash % (1 << (32 - p))), '0'))) AS rank
    FROM (SELECT column_name, ('0x' || sha256(item::VARCHAR)[1:8])::BIGINT AS hash FROM items)
    JOIN sizes USING (column_name)
    GROUP BY column_name, p, hash >> (32 - p)
), sketches AS (
    SELECT
        column_name,
        p,
        m,
        coalesce(sum(n), 0)::BIGINT AS exact_count,
        m - count(rank) AS unused,
        0.7213 / (1 + 1.079 / m) * m * m / (coalesce(sum(pow(2, -rank)), 0) + unused) AS raw
    FROM sizes LEFT JOIN used USING (column_name, p)
    GROUP BY column_name, p, m
)
SELECT
    column_name,
    p,
    m AS n_registers,
    CASE WHEN raw <= 2.5 * m AND unused > 0 THEN m * ln(m / unused) ELSE raw END AS estimate,
    exact_count,
    (estimate - exact_count) / nullif(exact_count, 0) AS relative_error
FROM sketches
