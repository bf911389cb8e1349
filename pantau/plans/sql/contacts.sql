-- Per active viewer who logged in between 1 and 31 March 2025: whom they may message.
WITH v AS (SELECT user_id AS viewer_id, role AS vrole FROM accounts
           WHERE active AND CAST(last_login AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
act AS (SELECT * FROM accounts WHERE active),
tgp AS (SELECT DISTINCT a.user_id AS t_id, g.user_id AS g_id FROM class_teachers ct
        JOIN accounts a ON a.teacher_id = ct.teacher_id JOIN students s ON s.class_id = ct.class_id
        JOIN guardianships g ON g.student_id = s.student_id),
pairs AS (
  SELECT v.viewer_id, v.vrole, tgp.g_id AS contact_id FROM v JOIN tgp ON tgp.t_id = v.viewer_id
    JOIN act ON act.user_id = tgp.g_id AND act.role = 'wali' WHERE v.vrole = 'guru'
  UNION
  SELECT v.viewer_id, v.vrole, CASE WHEN m.sender_id = v.viewer_id THEN m.recipient_id ELSE m.sender_id END
    FROM v JOIN messages m ON v.viewer_id IN (m.sender_id, m.recipient_id) WHERE v.vrole = 'guru'
  UNION
  SELECT v.viewer_id, v.vrole, tgp.t_id FROM v JOIN tgp ON tgp.g_id = v.viewer_id
    JOIN act ON act.user_id = tgp.t_id AND act.role = 'guru' WHERE v.vrole = 'wali'
  UNION
  SELECT v.viewer_id, v.vrole, act.user_id FROM v CROSS JOIN act WHERE v.vrole NOT IN ('guru', 'wali')),
ok AS (SELECT DISTINCT p.* FROM pairs p JOIN act ON act.user_id = p.contact_id WHERE p.viewer_id <> p.contact_id),
tclass AS (SELECT DISTINCT a.user_id, ct.class_id FROM accounts a JOIN class_teachers ct ON ct.teacher_id = a.teacher_id),
kids AS (SELECT DISTINCT g.user_id, s.name, s.class_id FROM guardianships g JOIN students s ON s.student_id = g.student_id)
SELECT ok.viewer_id, ok.contact_id, a.name, a.role, a.photo,
  CAST((SELECT count(*) FROM messages m WHERE m.sender_id = ok.contact_id AND m.recipient_id = ok.viewer_id
        AND m.is_read = false) AS BIGINT) AS unread,
  (SELECT m.body FROM messages m WHERE (m.sender_id = ok.contact_id AND m.recipient_id = ok.viewer_id)
      OR (m.sender_id = ok.viewer_id AND m.recipient_id = ok.contact_id)
   ORDER BY m.created_at DESC NULLS LAST, m.message_id DESC LIMIT 1) AS last_message,
  (SELECT m.created_at FROM messages m WHERE (m.sender_id = ok.contact_id AND m.recipient_id = ok.viewer_id)
      OR (m.sender_id = ok.viewer_id AND m.recipient_id = ok.contact_id)
   ORDER BY m.created_at DESC NULLS LAST, m.message_id DESC LIMIT 1) AS last_message_at,
  (SELECT string_agg(DISTINCT k.name, ', ' ORDER BY k.name COLLATE "binary") FROM kids k
   WHERE k.user_id = ok.contact_id
     AND (ok.vrole NOT IN ('guru', 'wali')
          OR (ok.vrole = 'guru' AND EXISTS (SELECT 1 FROM tclass WHERE tclass.user_id = ok.viewer_id AND tclass.class_id = k.class_id))
          OR (ok.vrole = 'wali' AND EXISTS (SELECT 1 FROM tclass WHERE tclass.user_id = ok.contact_id AND tclass.class_id = k.class_id)))
  ) AS child_names
FROM ok JOIN accounts a ON a.user_id = ok.contact_id
