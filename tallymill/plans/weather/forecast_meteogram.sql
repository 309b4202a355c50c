WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value)),
series AS (
    SELECT
        run_time, step_h, lat, lon,
        max(value) FILTER (short_name = '2t' AND level_type = 'heightAboveGround' AND level = 2) AS kelvin,
        max(value) FILTER (short_name = 'prmsl' AND level_type = 'meanSea' AND level = 0) AS pascals,
        max(value) FILTER (short_name = 'tp' AND level_type = 'surface' AND level = 0) AS rain_mm,
        max(value) FILTER (short_name = 'u' AND level_type = 'isobaricInhPa' AND level = 850) AS u,
        max(value) FILTER (short_name = 'v' AND level_type = 'isobaricInhPa' AND level = 850) AS v
    FROM finite
    GROUP BY ALL
), located AS (
    SELECT place_id, floor(4 * lat + 0.5) / 4 AS lat, (floor(4 * lon + 0.5) / 4 % 360 + 360) % 360 AS lon
    FROM places
    WHERE isfinite(lat) AND isfinite(lon)
)
SELECT
    place_id,
    run_time,
    step_h,
    run_time + to_hours(step_h) AS valid_time,
    kelvin - 273.15 AS t2m_c,
    pascals / 100 AS mslp_hpa,
    rain_mm,
    sqrt(u * u + v * v) AS wind_speed
FROM located JOIN series USING (lat, lon)
WHERE coalesce(kelvin, pascals, rain_mm, u, v) IS NOT NULL
