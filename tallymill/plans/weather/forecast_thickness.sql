WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    run_time, step_h, lat, lon,
    high.value - low.value AS thickness_m,
    avg(high.value - low.value) OVER (PARTITION BY run_time) AS run_mean_m
FROM (FROM finite WHERE short_name = 'gh' AND level_type = 'isobaricInhPa' AND level = 500) AS high
JOIN (FROM finite WHERE short_name = 'gh' AND level_type = 'isobaricInhPa' AND level = 850) AS low
    USING (run_time, step_h, lat, lon)
