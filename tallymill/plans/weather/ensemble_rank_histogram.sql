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
), ranked AS (
    SELECT step_h, len(list_filter(xs, lambda x: x < truth)) AS found, unnest(range(32))::INT AS truth_rank
    FROM cases
    WHERE n = 31
)
SELECT step_h, truth_rank, count(*) FILTER (found = truth_rank) AS n_cases, n_cases / count(*) AS share
FROM ranked
GROUP BY step_h, truth_rank
