SELECT seq, item_id, min(value) OVER recent AS window_min, max(value) OVER recent AS window_max
FROM user_log
WHERE item_id IS NOT NULL AND isfinite(value)
WINDOW recent AS (PARTITION BY item_id ORDER BY seq ROWS 99 PRECEDING)
