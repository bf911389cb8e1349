-- The fifty newest distinct audit events with the acting user.
WITH d AS (SELECT DISTINCT * FROM activity_log),
top AS (SELECT * FROM d ORDER BY created_at DESC NULLS LAST, id DESC LIMIT 50)
SELECT top.id, top.user_id, a.name AS user_name, a.role, top.action, top.detail, top.ip_address, top.created_at
FROM top LEFT JOIN accounts a ON a.user_id = top.user_id
