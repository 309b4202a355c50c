WITH cells AS (
    SELECT row_id, column_name, text
    FROM (SELECT purchase_id AS row_id, COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (CASE WHEN isfinite(price) THEN price + 0.0 END AS price) FROM purchases
    )) UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
), distinct_values AS (
    SELECT column_name, text, min(row_id) AS first_seen, count(*) AS n_rows FROM cells GROUP BY ALL
), kinds AS (
    SELECT column_name, column_type = 'VARCHAR' AS is_text, column_type IN ('BIGINT', 'DOUBLE') AS is_number
    FROM (DESCRIBE purchases)
)
SELECT
    column_name,
    count(text) AS n_distinct,
    min(CASE WHEN is_number THEN TRY_CAST(text AS DOUBLE) END) AS min_value,
    max(CASE WHEN is_number THEN TRY_CAST(text AS DOUBLE) END) AS max_value,
    max(CASE WHEN is_text THEN length(text) END)::INT AS max_length,
    (list(text ORDER BY first_seen) FILTER (is_text AND text IS NOT NULL))[1:5] AS samples,
    if(is_text, coalesce(sum(strlen(text) * n_rows), 0), 8 * (SELECT count(*) FROM purchases))::BIGINT AS logical_bytes
FROM kinds LEFT JOIN distinct_values USING (column_name)
GROUP BY column_name, is_text
