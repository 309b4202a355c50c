SELECT seq, user_id, count(*) OVER last_hour AS n_values, avg(value) OVER last_hour AS window_mean
FROM user_log
WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
WINDOW last_hour AS (PARTITION BY user_id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
