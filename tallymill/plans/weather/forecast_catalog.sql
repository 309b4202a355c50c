SELECT
    run_time, short_name, level_type, level,
    list(DISTINCT step_h ORDER BY step_h) AS step_list,
    count(DISTINCT (lat, lon)) AS n_nodes,
    count(DISTINCT (step_h, lat, lon)) FILTER (isfinite(value)) AS n_values,
    count(DISTINCT (step_h, lat, lon)) - n_values AS n_missing,
    count(*) - n_values - n_missing AS n_repeats
FROM forecast_grid
GROUP BY run_time, short_name, level_type, level
