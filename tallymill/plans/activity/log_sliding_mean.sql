SELECT seq, (count(*) OVER recent)::INT AS window_fill, avg(value) OVER recent AS window_mean
FROM user_log
WHERE isfinite(value)
WINDOW recent AS (ORDER BY seq ROWS 999 PRECEDING)
