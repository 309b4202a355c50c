WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value)),
pairs AS (
    SELECT *
    FROM (SELECT *, run_time + to_hours(step_h) AS valid_time FROM finite WHERE step_h > 0)
    JOIN (SELECT * EXCLUDE (step_h) RENAME (run_time AS valid_time, value AS truth) FROM finite WHERE step_h = 0)
        USING (valid_time, short_name, level_type, level, lat, lon)
), anomalies AS (
    SELECT run_time, step_h, pairs.value - normal.value AS f, truth - normal.value AS a
    FROM pairs JOIN climatology AS normal USING (short_name, level_type, level, lat, lon)
    WHERE short_name = 'gh' AND level_type = 'isobaricInhPa' AND level = 500
        AND lat BETWEEN 20 AND 80
        AND month_no = month(valid_time)
        AND isfinite(normal.value)
), scores AS (
    SELECT run_time, step_h, count(*) AS n_nodes, sum(f * a) / nullif(sqrt(sum(f * f) * sum(a * a)), 0) AS acc
    FROM anomalies
    GROUP BY ALL
)
SELECT *, min(step_h) FILTER (acc < 0.6) OVER (PARTITION BY run_time) AS first_poor_step FROM scores
