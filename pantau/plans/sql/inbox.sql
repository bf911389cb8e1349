-- Every message with sender, student and the recipient's unread total.
SELECT m.message_id, m.recipient_id, m.sender_id, u.name AS sender_name, u.role AS sender_role, m.student_id,
       s.name AS student_name, m.subject, m.body, m.is_read, m.created_at,
       CAST((SELECT count(*) FROM messages x WHERE x.recipient_id = m.recipient_id AND x.is_read = false) AS BIGINT)
         AS recipient_unread
FROM messages m LEFT JOIN accounts u ON u.user_id = m.sender_id LEFT JOIN students s ON s.student_id = m.student_id
