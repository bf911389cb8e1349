-- Latest login time and address per account.
WITH d AS (SELECT DISTINCT * FROM activity_log WHERE action = 'Login' AND user_id IS NOT NULL),
last AS (SELECT * FROM d QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY created_at DESC NULLS LAST, id DESC) = 1)
SELECT last.user_id, (SELECT max(created_at) FROM d WHERE d.user_id = last.user_id) AS last_login,
       last.ip_address AS login_ip, CAST((SELECT count(*) FROM d WHERE d.user_id = last.user_id) AS BIGINT) AS logins
FROM last
