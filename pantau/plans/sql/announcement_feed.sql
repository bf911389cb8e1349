-- Per active viewer who logged in between 1 and 31 March 2025: the sent announcements addressed to them.
WITH v AS (SELECT user_id AS viewer_id, role FROM accounts
           WHERE active AND CAST(last_login AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
act AS (SELECT * FROM accounts WHERE active),
kids AS (SELECT DISTINCT g.user_id, s.class_id FROM guardianships g JOIN students s ON s.student_id = g.student_id
         WHERE s.class_id IS NOT NULL),
pairs AS (
  SELECT v.viewer_id, n.* FROM v JOIN announcements n
    ON n.status = 'Terkirim' AND (n.target_role = 'semua' OR n.target_role = v.role)
  WHERE v.role <> 'wali' OR n.class_id IS NULL
     OR EXISTS (SELECT 1 FROM kids WHERE kids.user_id = v.viewer_id AND kids.class_id = n.class_id))
SELECT p.viewer_id, p.announcement_id, p.title, p.body, p.target_role, p.class_id, c.name AS class_name,
       u.name AS sender_name, p.created_at,
       CAST((SELECT count(DISTINCT r.user_id) FROM unnest(p.reads) t(r)) AS BIGINT) AS total_reads,
       list_contains([r.user_id FOR r IN p.reads], p.viewer_id) AS has_read,
       CAST(CASE WHEN p.target_role = 'wali' AND p.class_id IS NOT NULL THEN
              (SELECT count(DISTINCT g.user_id) FROM guardianships g JOIN students s ON s.student_id = g.student_id
               JOIN act ON act.user_id = g.user_id WHERE s.class_id = p.class_id)
            WHEN p.target_role = 'semua' THEN (SELECT count(*) FROM act)
            ELSE (SELECT count(*) FROM act WHERE act.role = p.target_role) END AS BIGINT) AS audience
FROM pairs p LEFT JOIN school_classes c ON c.class_id = p.class_id LEFT JOIN accounts u ON u.user_id = p.sender_id
