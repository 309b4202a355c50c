WITH elements AS (
    SELECT *, unnest(range(len(vals))) AS k, unnest(vals) AS element
    FROM forecast_messages
    WHERE len(vals) = n_lat::BIGINT * n_lon
), feed AS (
    SELECT
        run_time, step_h, short_name, level_type, level,
        lat0 - (k // n_lon) / 4 AS lat,
        ((lon0 + (k % n_lon) / 4) % 360 + 360) % 360 AS lon,
        CASE WHEN isfinite(element) THEN element END AS value,
        message_id
    FROM elements
    QUALIFY message_id = max(message_id) OVER (PARTITION BY run_time, step_h, short_name, level_type, level, lat, lon)
)
SELECT * EXCLUDE (message_id) REPLACE (if(lon >= 180, lon - 360, lon) AS lon)
FROM feed
WHERE step_h IN (0, 6, 12, 18, 24)
    AND short_name IN ('t', '2t', 'u', 'v', 'gh', 'prmsl', 'tp')
    AND (level_type = 'isobaricInhPa' AND level IN (500, 850)
        OR level_type = 'heightAboveGround' AND level = 2
        OR level_type IN ('meanSea', 'surface'))
    AND lat BETWEEN 34 AND 46
    AND (feed.lon >= 345 OR feed.lon <= 10)
