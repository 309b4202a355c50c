WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    run_time, step_h, short_name, level_type, level,
    count(*) AS n_nodes,
    min(value) AS min_value,
    max(value) AS max_value,
    avg(value) AS mean_value,
    sum(value * cos(radians(lat))) / sum(cos(radians(lat))) AS area_mean
FROM finite
GROUP BY ALL
