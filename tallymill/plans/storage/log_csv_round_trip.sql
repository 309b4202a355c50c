SELECT seq, ts, user_id, value FROM user_log
