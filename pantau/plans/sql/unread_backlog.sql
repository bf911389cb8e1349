-- Unread messages per recipient with age of the oldest at 31 March 2025.
SELECT m.recipient_id, a.role, a.active, CAST(count(*) AS BIGINT) AS unread,
       CAST(count(DISTINCT m.sender_id) AS BIGINT) AS senders, min(m.created_at) AS oldest_at,
       CAST(DATE '2025-03-31' - CAST(min(m.created_at) AS DATE) AS INTEGER) AS oldest_age_days
FROM messages m LEFT JOIN accounts a ON a.user_id = m.recipient_id
WHERE m.is_read = false GROUP BY m.recipient_id, a.role, a.active
