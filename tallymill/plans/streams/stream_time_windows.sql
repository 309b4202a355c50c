SELECT window_start, region, count(*) AS n_events, avg(x) AS mean_value, min(x) AS min_value, max(x) AS max_value
FROM (
    SELECT
        time_bucket(INTERVAL 15 MINUTES, ts) - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
        region,
        CASE WHEN isfinite(value) THEN value END AS x
    FROM user_log
    WHERE ts IS NOT NULL
)
GROUP BY ALL
