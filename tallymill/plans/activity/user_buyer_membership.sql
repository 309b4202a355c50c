SELECT DISTINCT user_id, user_id IN (SELECT customer_id FROM purchases WHERE customer_id IS NOT NULL) AS is_buyer
FROM user_log
WHERE user_id IS NOT NULL
