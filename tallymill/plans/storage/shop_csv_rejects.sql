WITH split AS (
    SELECT file_id, line_no, line, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",\r]*),', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
    ) AS fields
    FROM shop_csv
    WHERE line_no > 1
), checked AS (
    SELECT
        file_id,
        line_no,
        list_transform(fields, lambda x: x IS NULL OR TRY_CAST(regexp_extract(x, '^-?\d+$') AS BIGINT) IS NOT NULL) AS whole,
        CASE
            WHEN regexp_full_match(line, '[\x00- ]*') THEN 'blank line'
            WHEN NOT regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r]*),)+') THEN 'broken quoting'
            WHEN len(fields) != 7 THEN len(fields) || ' fields instead of 7'
            WHEN NOT whole[1] THEN 'order_id is not a bigint'
            WHEN NOT whole[2] THEN 'product_id is not a bigint'
            WHEN NOT regexp_full_match(fields[4], '-?\d+(\.\d+)?') THEN 'price is not a double'
            WHEN NOT whole[5] THEN 'quantity is not a bigint'
            WHEN NOT regexp_full_match(fields[7], '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                OR fields[7] < '0001'
                OR fields[7] IS NOT NULL AND TRY_CAST(fields[7] AS TIMESTAMP) IS NULL
                THEN 'ordered_at is not a timestamp_ntz'
        END AS reason
    FROM split
)
SELECT file_id, reason, count(*) AS n_lines, min(line_no) AS first_line
FROM checked
WHERE reason IS NOT NULL
GROUP BY ALL
