WITH split AS (
    SELECT file_id, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM shop_csv
    WHERE line_no > 1 AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r]*),){7}')
), cells AS (
    SELECT file_id, unnest(range(7)) AS column_no, unnest(fields) AS text FROM split
), names AS (
    SELECT
        file_id,
        unnest(range(7)) AS column_no,
        unnest(['order_id', 'product_id', 'category', 'price', 'quantity', 'country', 'timestamp']) AS column_name
    FROM (SELECT DISTINCT file_id FROM shop_csv)
), checked AS (
    SELECT
        file_id,
        column_no,
        CASE
            WHEN bool_and(regexp_full_match(text, '-?\d+') AND TRY_CAST(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(regexp_full_match(text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                AND text >= '0001' AND TRY_CAST(text AS TIMESTAMP) IS NOT NULL) THEN 'timestamp'
        END AS fitting_type,
        count(*) AS n
    FROM cells
    WHERE text IS NOT NULL
    GROUP BY ALL
)
SELECT file_id, column_name, coalesce(fitting_type, 'string') AS inferred_type, coalesce(n, 0) AS n_values
FROM names LEFT JOIN checked USING (file_id, column_no)
