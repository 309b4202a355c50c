WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    run_time,
    lat,
    if(lon >= 180, lon - 360, lon) AS lon,
    u,
    v,
    sqrt(u * u + v * v) AS speed,
    len(list_filter(range(3, 30, 3), lambda edge: edge < sqrt(u * u + v * v)))::INT AS speed_band,
    lat = floor(lat) AND lon = floor(lon) AS has_barb
FROM (
    SELECT run_time, lat, lon, max(value) FILTER (short_name = 'u') AS u, max(value) FILTER (short_name = 'v') AS v
    FROM finite
    WHERE step_h = 0 AND level_type = 'isobaricInhPa' AND level = 850
    GROUP BY ALL
)
WHERE u IS NOT NULL AND v IS NOT NULL
