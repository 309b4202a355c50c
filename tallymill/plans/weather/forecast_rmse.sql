WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value)),
pairs AS (
    SELECT *
    FROM (SELECT *, run_time + to_hours(step_h) AS valid_time FROM finite WHERE step_h > 0)
    JOIN (SELECT * EXCLUDE (step_h) RENAME (run_time AS valid_time, value AS truth) FROM finite WHERE step_h = 0)
        USING (valid_time, short_name, level_type, level, lat, lon)
)
SELECT short_name, level_type, level, step_h, count(*) AS n_pairs, sqrt(avg(pow(value - truth, 2))) AS rmse
FROM pairs
GROUP BY ALL
