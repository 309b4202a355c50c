WITH finite AS (SELECT DISTINCT * FROM forecast_grid WHERE isfinite(value))
SELECT *, n_nodes / sum(n_nodes) OVER (PARTITION BY run_time, step_h) AS share
FROM (
    SELECT
        run_time,
        step_h,
        len(list_filter(range(5400, 5900, 40), lambda edge: edge < value))::INT AS band,
        count(*) AS n_nodes
    FROM finite
    WHERE short_name = 'gh' AND level_type = 'isobaricInhPa' AND level = 500
    GROUP BY ALL
)
