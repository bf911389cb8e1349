-- The March 2025 recap of each student for every active account allowed to see it.
WITH cur_scores AS (
  SELECT s.*, a.code FROM assessments s JOIN aspects a USING (aspect_id) WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
vis AS (
  SELECT a.user_id AS viewer_id, s.student_id FROM accounts a JOIN students s ON a.role IN ('admin', 'kepsek') WHERE a.active
  UNION
  SELECT a.user_id, s.student_id FROM accounts a JOIN class_teachers ct ON ct.teacher_id = a.teacher_id
    JOIN students s ON s.class_id = ct.class_id WHERE a.active AND a.role = 'guru'
  UNION
  SELECT a.user_id, g.student_id FROM accounts a JOIN guardianships g ON g.user_id = a.user_id
    WHERE a.active AND a.role = 'wali'),
att AS (SELECT student_id, count(*) AS n, count(*) FILTER (WHERE st = 'hadir') AS h FROM cur_att
        WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY student_id),
m AS (SELECT student_id, code, CAST(sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) AS BIGINT) AS v
      FROM cur_scores WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY ALL),
r AS (
  SELECT s.student_id, s.class_id,
    CAST(CASE WHEN att.n > 0 THEN (200 * att.h + att.n) // (2 * att.n) END AS BIGINT) AS pct_present,
    (SELECT v FROM m WHERE m.student_id = s.student_id AND code = 'kognitif') AS kognitif,
    (SELECT v FROM m WHERE m.student_id = s.student_id AND code = 'sosial') AS sosial,
    (SELECT v FROM m WHERE m.student_id = s.student_id AND code = 'motorik') AS motorik,
    (SELECT v FROM m WHERE m.student_id = s.student_id AND code = 'komunikasi') AS komunikasi,
    (SELECT v FROM m WHERE m.student_id = s.student_id AND code = 'bina_diri') AS bina_diri
  FROM students s LEFT JOIN att ON att.student_id = s.student_id WHERE s.active)
SELECT vis.viewer_id, r.*,
  CASE WHEN kognitif IS NULL THEN '-' WHEN kognitif >= 80 THEN 'Baik' WHEN kognitif >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS kognitif_band,
  CASE WHEN sosial IS NULL THEN '-' WHEN sosial >= 80 THEN 'Baik' WHEN sosial >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS sosial_band,
  CASE WHEN motorik IS NULL THEN '-' WHEN motorik >= 80 THEN 'Baik' WHEN motorik >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS motorik_band,
  CASE WHEN komunikasi IS NULL THEN '-' WHEN komunikasi >= 80 THEN 'Baik' WHEN komunikasi >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS komunikasi_band,
  CASE WHEN bina_diri IS NULL THEN '-' WHEN bina_diri >= 80 THEN 'Baik' WHEN bina_diri >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS bina_diri_band
FROM vis JOIN r USING (student_id)
