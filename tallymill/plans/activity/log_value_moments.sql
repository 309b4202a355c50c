SELECT
    action,
    count(x) AS n_values,
    coalesce(avg(x), 0) AS mean,
    coalesce(var_samp(x), 0) AS var_sample,
    coalesce(var_pop(x), 0) AS var_population,
    coalesce(stddev_samp(x), 0) AS std_sample,
    coalesce(min(x), 'inf'::DOUBLE) AS min_value,
    coalesce(max(x), '-inf'::DOUBLE) AS max_value
FROM (SELECT action, CASE WHEN isfinite(value) THEN value END AS x FROM user_log)
GROUP BY action
