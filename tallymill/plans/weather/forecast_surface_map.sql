WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT
    run_time,
    lat,
    if(lon >= 180, lon - 360, lon) AS lon,
    strftime(run_time, '%Y-%m-%dT%H:%M') AS valid_label,
    t2m_c,
    mslp_hpa,
    list_sum(list_transform(range(10, 42, 2), lambda edge: (edge < t2m_c)::INT))::INT AS temp_band,
    list_sum(list_transform(range(990, 1030, 4), lambda edge: (edge < mslp_hpa)::INT))::INT AS pressure_band
FROM (
    SELECT
        run_time, lat, lon,
        max(value) FILTER (short_name = '2t' AND level_type = 'heightAboveGround' AND level = 2) - 273.15 AS t2m_c,
        max(value) FILTER (short_name = 'prmsl' AND level_type = 'meanSea' AND level = 0) / 100 AS mslp_hpa
    FROM finite
    WHERE step_h = 0
    GROUP BY ALL
)
WHERE t2m_c IS NOT NULL OR mslp_hpa IS NOT NULL
