SELECT region, action, count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT item_id) AS n_items
FROM user_log
GROUP BY region, action
