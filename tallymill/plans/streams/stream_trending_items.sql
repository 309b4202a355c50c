SELECT hour_start, (row_number() OVER busiest)::INT AS place, item_id, n_events
FROM (
    SELECT date_trunc('hour', ts) AS hour_start, item_id, count(*) AS n_events
    FROM user_log
    WHERE ts IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
WINDOW busiest AS (PARTITION BY hour_start ORDER BY n_events DESC, item_id)
QUALIFY place <= 10
