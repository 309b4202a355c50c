SELECT
    run_time, step_h, short_name, level_type, level, lat, lon,
    count(*)::INT AS n_members,
    avg(value) AS mean_value,
    stddev_samp(value) AS spread,
    quantile_cont(value, 0.05) AS p05,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.75) AS p75,
    quantile_cont(value, 0.95) AS p95,
    avg((value > CASE short_name WHEN 'tp' THEN 50 WHEN '2t' THEN 298.15 END)::INT) AS p_exceed
FROM (SELECT DISTINCT * FROM ensemble_grid WHERE isfinite(value))
GROUP BY ALL
