WITH cells AS (
    SELECT column_name, text, count(*) AS n_rows
    FROM (SELECT COLUMNS(*)::VARCHAR FROM purchases) UNPIVOT (text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), facts AS (
    SELECT
        column_name,
        column_type,
        (SELECT count(*) FROM purchases) AS n,
        coalesce(min(TRY_CAST(text AS BIGINT)), 0) AS low,
        coalesce(max(TRY_CAST(text AS BIGINT)), 0) AS high,
        count(*) FILTER (isfinite(TRY_CAST(text AS DOUBLE))
            AND NOT (regexp_full_match(text, '-?\d+\.\d{1,3}') AND abs(TRY_CAST(text AS DOUBLE)) < 16384)) AS n_wide,
        count(text) AS n_distinct,
        coalesce(sum(n_rows), 0) AS n_values,
        coalesce(sum(strlen(text)), 0) AS distinct_bytes,
        coalesce(sum(strlen(text) * n_rows), 0) AS text_bytes
    FROM (DESCRIBE purchases) LEFT JOIN cells USING (column_name)
    GROUP BY column_name, column_type
)
SELECT
    column_name,
    CASE
        WHEN column_type = 'VARCHAR' THEN if(2 * n_distinct < n_values, 'category', 'string')
        WHEN column_type = 'DOUBLE' THEN if(n_wide = 0, 'float32', 'float64')
        WHEN column_type = 'TIMESTAMP' THEN 'timestamp'
        WHEN low >= 0 AND high <= 255 THEN 'uint8'
        WHEN low >= -128 AND high <= 127 THEN 'int8'
        WHEN low >= 0 AND high <= 65535 THEN 'uint16'
        WHEN low >= -32768 AND high <= 32767 THEN 'int16'
        WHEN low >= 0 AND high <= 4294967295 THEN 'uint32'
        WHEN low >= -2147483648 AND high <= 2147483647 THEN 'int32'
        ELSE 'int64'
    END AS narrow_type,
    if(column_type = 'VARCHAR', text_bytes, 8 * n)::BIGINT AS bytes_before,
    CASE
        WHEN narrow_type IN ('string', 'timestamp') THEN bytes_before
        WHEN narrow_type = 'category'
            THEN distinct_bytes + n * CASE WHEN n_distinct < 128 THEN 1 WHEN n_distinct < 32768 THEN 2 ELSE 4 END
        ELSE n * TRY_CAST(regexp_extract(narrow_type, '\d+') AS INT) // 8
    END::BIGINT AS bytes_after,
    coalesce(bytes_before / nullif(bytes_after, 0), 0) AS reduction
FROM facts
