SELECT DISTINCT run_time, step_h, lat, lon, level, CASE WHEN isfinite(value) THEN value END AS value
FROM forecast_grid
WHERE short_name = 't' AND level_type = 'isobaricInhPa'
QUALIFY rank() OVER (PARTITION BY run_time, step_h ORDER BY abs(level - 850), level DESC) = 1
