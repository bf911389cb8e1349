-- March 2025 class report: aspect means and zero-filled status counts per active student with a class.
WITH cur_scores AS (
  SELECT s.*, a.code FROM assessments s JOIN aspects a USING (aspect_id) WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
m AS (SELECT student_id, code, sum(score) AS s, count(*) AS n FROM cur_scores
      WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY ALL),
r AS (SELECT student_id, code, CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS BIGINT) AS v FROM m),
a AS (SELECT student_id, count(*) FILTER (WHERE st = 'hadir') AS hadir, count(*) FILTER (WHERE st = 'sakit') AS sakit,
             count(*) FILTER (WHERE st = 'izin') AS izin, count(*) FILTER (WHERE st = 'alpha') AS alpha
      FROM cur_att WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY student_id)
SELECT st.student_id, st.name, st.class_id, c.name AS class_name, c.level_name, '3/2025' AS period,
  (SELECT v FROM r WHERE r.student_id = st.student_id AND code = 'kognitif') AS kognitif,
  (SELECT v FROM r WHERE r.student_id = st.student_id AND code = 'sosial') AS sosial,
  (SELECT v FROM r WHERE r.student_id = st.student_id AND code = 'motorik') AS motorik,
  (SELECT v FROM r WHERE r.student_id = st.student_id AND code = 'komunikasi') AS komunikasi,
  (SELECT v FROM r WHERE r.student_id = st.student_id AND code = 'bina_diri') AS bina_diri,
  CAST(coalesce(a.hadir, 0) AS BIGINT) AS hadir, CAST(coalesce(a.sakit, 0) AS BIGINT) AS sakit,
  CAST(coalesce(a.izin, 0) AS BIGINT) AS izin, CAST(coalesce(a.alpha, 0) AS BIGINT) AS alpha
FROM students st LEFT JOIN school_classes c ON c.class_id = st.class_id LEFT JOIN a ON a.student_id = st.student_id
WHERE st.active AND st.class_id IS NOT NULL
