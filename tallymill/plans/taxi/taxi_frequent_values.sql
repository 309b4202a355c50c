WITH counts AS (
    SELECT column_name, value_text, count(*) AS n_rows
    FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT vendor_code, rate_code, store_and_fwd_flag, pickup_zone, dropoff_zone, payment_type FROM taxi_trips)
    ) UNPIVOT (value_text FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
)
SELECT
    column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_rows DESC, value_text)::INT AS place,
    value_text,
    n_rows,
    n_rows / sum(n_rows) OVER (PARTITION BY column_name) AS share,
    ((SELECT count(*) FROM taxi_trips) - sum(n_rows) OVER (PARTITION BY column_name))::BIGINT AS n_missing
FROM counts
QUALIFY place <= 10
