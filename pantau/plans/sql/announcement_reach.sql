-- Per sent announcement: audience, readers and share read.
WITH act AS (SELECT * FROM accounts WHERE active),
aud AS (
  SELECT n.announcement_id,
    CASE WHEN n.target_role = 'wali' AND n.class_id IS NOT NULL THEN
           (SELECT count(DISTINCT g.user_id) FROM guardianships g JOIN students s ON s.student_id = g.student_id
            JOIN act ON act.user_id = g.user_id WHERE s.class_id = n.class_id)
         WHEN n.target_role = 'semua' THEN (SELECT count(*) FROM act)
         ELSE (SELECT count(*) FROM act WHERE act.role = n.target_role) END AS audience,
    (SELECT count(DISTINCT r.user_id) FROM unnest(n.reads) t(r)) AS readers
  FROM announcements n WHERE n.status = 'Terkirim')
SELECT n.announcement_id, n.target_role, n.class_id, CAST(aud.audience AS BIGINT) AS audience,
       CAST(aud.readers AS BIGINT) AS readers,
       CAST(CASE WHEN aud.audience > 0 THEN (200 * aud.readers + aud.audience) // (2 * aud.audience) END AS BIGINT) AS pct_read
FROM announcements n JOIN aud USING (announcement_id)
