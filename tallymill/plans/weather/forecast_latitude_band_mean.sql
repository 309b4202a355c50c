WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    run_time,
    step_h,
    (10 * floor(lat / 10))::INT AS band_south,
    if(lon >= 180, lon - 360, lon) AS lon,
    run_time + to_hours(step_h) AS valid_time,
    count(*) AS n_nodes,
    avg(value) AS mean_height
FROM finite
WHERE short_name = 'gh' AND level_type = 'isobaricInhPa' AND level = 500
GROUP BY ALL
