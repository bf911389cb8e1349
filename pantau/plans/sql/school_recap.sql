-- Per active class, written as the naive join: every 30-day score row of a student joined with every
-- attendance row of the same month number (any year), then averaged.
WITH cur_scores AS (
  SELECT s.*, a.code FROM assessments s JOIN aspects a USING (aspect_id) WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
sc AS (SELECT * FROM cur_scores WHERE day >= DATE '2025-03-01'),
att AS (SELECT * FROM cur_att WHERE month(day) = 3),
joined AS (
  SELECT st.class_id, st.student_id, sc.score, sc.code, att.st
  FROM students st
  LEFT JOIN sc ON sc.student_id = st.student_id
  LEFT JOIN att ON att.student_id = st.student_id
  WHERE st.active AND st.class_id IS NOT NULL),
agg AS (
  SELECT class_id, count(DISTINCT student_id) AS student_count,
         sum(CASE WHEN st = 'hadir' THEN 1 ELSE 0 END) AS h, count(*) AS rows_n,
         sum(score) AS s, count(score) AS p,
         sum(score) FILTER (WHERE code = 'kognitif') AS s1, count(score) FILTER (WHERE code = 'kognitif') AS p1,
         sum(score) FILTER (WHERE code = 'sosial') AS s2, count(score) FILTER (WHERE code = 'sosial') AS p2,
         sum(score) FILTER (WHERE code = 'motorik') AS s3, count(score) FILTER (WHERE code = 'motorik') AS p3,
         sum(score) FILTER (WHERE code = 'komunikasi') AS s4, count(score) FILTER (WHERE code = 'komunikasi') AS p4
  FROM joined GROUP BY class_id)
SELECT c.class_id, c.name AS class_name, CAST(coalesce(agg.student_count, 0) AS BIGINT) AS student_count,
  CAST(coalesce((200 * agg.h + agg.rows_n) // (2 * agg.rows_n), 0) AS BIGINT) AS pct_present,
  CAST(CASE WHEN p1 > 0 THEN sign(s1) * ((2 * abs(s1) + p1) // (2 * p1)) END AS BIGINT) AS kognitif,
  CAST(CASE WHEN p2 > 0 THEN sign(s2) * ((2 * abs(s2) + p2) // (2 * p2)) END AS BIGINT) AS sosial,
  CAST(CASE WHEN p3 > 0 THEN sign(s3) * ((2 * abs(s3) + p3) // (2 * p3)) END AS BIGINT) AS motorik,
  CAST(CASE WHEN p4 > 0 THEN sign(s4) * ((2 * abs(s4) + p4) // (2 * p4)) END AS BIGINT) AS komunikasi,
  CAST(CASE WHEN p > 0 THEN sign(s) * ((2 * abs(s) + p) // (2 * p)) END AS BIGINT) AS mean_all,
  CASE WHEN p > 0 AND s >= 75 * p THEN 'Baik' WHEN p > 0 AND s >= 60 * p THEN 'Cukup' ELSE 'Perlu Perhatian' END AS band
FROM school_classes c LEFT JOIN agg USING (class_id)
WHERE c.active
