WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    *,
    min(mean_c) OVER (PARTITION BY run_time) AS region_min_c,
    max(mean_c) OVER (PARTITION BY run_time) AS region_max_c
FROM (
    SELECT run_time, lat, lon, count(*) AS n_steps, avg(value) - 273.15 AS mean_c
    FROM finite
    WHERE short_name = 't' AND level_type = 'isobaricInhPa' AND level = 500
    GROUP BY ALL
)
