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
), held AS (
    SELECT
        run_time,
        step_h,
        count(value) AS n_values,
        avg(value) FILTER (short_name = 't' AND level_type = 'isobaricInhPa' AND level = 500) AS mean_t500_k
    FROM feed
    GROUP BY ALL
), received AS (
    SELECT
        run_time,
        step_h,
        count(*) AS n_messages,
        count(*) FILTER (len(vals) IS DISTINCT FROM n_lat::BIGINT * n_lon) AS n_rejected
    FROM forecast_messages
    GROUP BY ALL
)
SELECT run_time, step_h, n_messages, n_rejected, coalesce(n_values, 0) AS n_values, mean_t500_k
FROM received LEFT JOIN held USING (run_time, step_h)
