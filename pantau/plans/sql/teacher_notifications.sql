-- Per active teacher account, the five newest unread messages and unread announcements for everyone or teachers.
WITH t AS (SELECT user_id FROM accounts WHERE active AND teacher_id IS NOT NULL),
items AS (
  SELECT m.recipient_id AS user_id, 'pesan' AS kind, m.message_id AS source_id, coalesce(m.subject, 'Pesan baru') AS title,
         m.body AS description, m.created_at AS "at"
  FROM messages m JOIN t ON t.user_id = m.recipient_id WHERE m.is_read = false
  UNION ALL
  SELECT t.user_id, 'pengumuman', n.announcement_id, n.title, n.body, n.created_at
  FROM announcements n CROSS JOIN t
  WHERE n.status = 'Terkirim' AND n.target_role IN ('semua', 'guru')
    AND NOT list_contains([r.user_id FOR r IN n.reads], t.user_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "at" DESC NULLS LAST, kind, source_id DESC) AS rk
           FROM items)
SELECT user_id, CAST(rk AS INTEGER) AS rank, kind, source_id, title, description, "at" FROM ranked WHERE rk <= 5
