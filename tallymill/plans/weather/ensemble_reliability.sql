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
    least(9, 10 * above // n)::INT AS chance_bin,
    count(*) AS n_cases,
    avg(above / n) AS mean_chance,
    avg((truth > 298.15)::INT) AS observed_share
FROM (SELECT *, len(list_filter(xs, lambda x: x > 298.15)) AS above FROM cases)
GROUP BY ALL
