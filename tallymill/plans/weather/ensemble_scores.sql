WITH members AS (
    SELECT DISTINCT *, run_time + to_hours(step_h) AS valid_time
    FROM ensemble_grid
    WHERE short_name = '2t' AND level_type = 'heightAboveGround' AND level = 2 AND isfinite(value)
), truths AS (
    SELECT DISTINCT run_time AS valid_time, lat, lon, value AS truth
    FROM forecast_grid
    WHERE short_name = '2t' AND level_type = 'heightAboveGround' AND level = 2 AND isfinite(value) AND step_h = 0
), cases AS (
    SELECT run_time, step_h, lat, lon, truth, list(value) AS xs, count(*) AS n
    FROM members JOIN truths USING (valid_time, lat, lon)
    GROUP BY ALL
)
SELECT
    step_h,
    count(*) AS n_cases,
    avg(list_avg(list_transform(xs, lambda x: abs(x - truth) - list_avg(list_transform(xs, lambda z: abs(x - z))) / 2)))
        AS crps,
    sqrt(avg(pow(list_avg(xs) - truth, 2))) AS rmse,
    sqrt(avg(list_var_samp(xs))) AS spread
FROM cases
WHERE n >= 2
GROUP BY step_h
