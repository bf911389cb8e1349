-- Messages placed in their unordered account pair and numbered by time (undated messages first).
SELECT least(sender_id, recipient_id) AS user_a, greatest(sender_id, recipient_id) AS user_b,
       CAST(row_number() OVER (PARTITION BY least(sender_id, recipient_id), greatest(sender_id, recipient_id)
                               ORDER BY m.created_at NULLS FIRST, message_id) AS BIGINT) AS position,
       m.message_id, m.sender_id, u.name AS sender_name, m.body, m.is_read, m.created_at
FROM messages m LEFT JOIN accounts u ON u.user_id = m.sender_id
