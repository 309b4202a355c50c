-- Distances are in twentieths of a degree, which makes them whole numbers.
WITH reached AS (
    SELECT *,
        (floor(10 * lat) + north)::INTEGER AS lat_tenths, abs(2 * lat_tenths - 20 * lat) AS lat_distance,
        (floor(10 * lon) + east)::INTEGER AS unwrapped, abs(2 * unwrapped - 20 * lon) AS lon_distance
    FROM (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value)), range(-2, 3) n(north), range(-2, 3) e(east)
)
SELECT run_time, step_h, short_name, level_type, level, lat_tenths, (unwrapped + 3600) % 3600 AS lon_tenths,
    sum(value * (5 - lat_distance) * (5 - lon_distance)) / 25 AS value
FROM reached
WHERE lat_distance < 5 AND lon_distance < 5
GROUP BY ALL
HAVING sum((5 - lat_distance) * (5 - lon_distance)) = 25
