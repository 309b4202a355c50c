SELECT
    seq,
    count(*) OVER so_far AS n_values,
    avg(value) OVER so_far AS running_mean,
    coalesce(var_samp(value) OVER so_far, 0) AS running_variance,
    min(value) OVER so_far AS running_min,
    max(value) OVER so_far AS running_max
FROM user_log
WHERE isfinite(value)
WINDOW so_far AS (ORDER BY seq ROWS UNBOUNDED PRECEDING)
