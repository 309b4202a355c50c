SELECT
    run_time, step_h, lat, lon,
    lag(step_h, 1, 0) OVER steps AS from_step_h,
    run_time + to_hours(step_h) AS valid_time,
    value - lag(value, 1, 0) OVER steps AS rain_mm,
    rain_mm / (step_h - from_step_h) AS rate_mm_h
FROM (SELECT DISTINCT * FROM forecast_grid)
WHERE short_name = 'tp' AND level_type = 'surface' AND level = 0 AND step_h > 0 AND isfinite(value)
WINDOW steps AS (PARTITION BY run_time, lat, lon ORDER BY step_h)
