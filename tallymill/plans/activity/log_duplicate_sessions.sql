SELECT session_id, count(*) AS n_rows, min(seq) AS first_seq
FROM user_log
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(*) > 1
