-- Per active student with a class: means since 1 March 2025 and March (any year) status counts.
WITH cur_scores AS (
  SELECT s.*, a.code FROM assessments s JOIN aspects a USING (aspect_id) WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
m AS (SELECT student_id,
        sum(score) FILTER (WHERE code = 'kognitif') AS s1, count(*) FILTER (WHERE code = 'kognitif') AS n1,
        sum(score) FILTER (WHERE code = 'sosial') AS s2, count(*) FILTER (WHERE code = 'sosial') AS n2,
        sum(score) FILTER (WHERE code = 'motorik') AS s3, count(*) FILTER (WHERE code = 'motorik') AS n3,
        sum(score) FILTER (WHERE code = 'komunikasi') AS s4, count(*) FILTER (WHERE code = 'komunikasi') AS n4,
        sum(score) FILTER (WHERE code = 'bina_diri') AS s5, count(*) FILTER (WHERE code = 'bina_diri') AS n5,
        sum(score) AS s, count(*) AS n
      FROM cur_scores WHERE day >= DATE '2025-03-01' GROUP BY student_id),
a AS (SELECT student_id, count(*) FILTER (WHERE st = 'hadir') AS hadir, count(*) FILTER (WHERE st = 'sakit') AS sakit,
             count(*) FILTER (WHERE st = 'izin') AS izin, count(*) FILTER (WHERE st = 'alpha') AS alpha
      FROM cur_att WHERE month(day) = 3 GROUP BY student_id)
SELECT st.student_id, st.name, st.class_id,
  CAST(CASE WHEN n1 > 0 THEN sign(s1) * ((2 * abs(s1) + n1) // (2 * n1)) END AS BIGINT) AS kognitif,
  CAST(CASE WHEN n2 > 0 THEN sign(s2) * ((2 * abs(s2) + n2) // (2 * n2)) END AS BIGINT) AS sosial,
  CAST(CASE WHEN n3 > 0 THEN sign(s3) * ((2 * abs(s3) + n3) // (2 * n3)) END AS BIGINT) AS motorik,
  CAST(CASE WHEN n4 > 0 THEN sign(s4) * ((2 * abs(s4) + n4) // (2 * n4)) END AS BIGINT) AS komunikasi,
  CAST(CASE WHEN n5 > 0 THEN sign(s5) * ((2 * abs(s5) + n5) // (2 * n5)) END AS BIGINT) AS bina_diri,
  CAST(CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + n) // (2 * n)) END AS BIGINT) AS mean_all,
  CAST(coalesce(a.hadir, 0) AS BIGINT) AS hadir, CAST(coalesce(a.sakit, 0) AS BIGINT) AS sakit,
  CAST(coalesce(a.izin, 0) AS BIGINT) AS izin, CAST(coalesce(a.alpha, 0) AS BIGINT) AS alpha
FROM students st LEFT JOIN m USING (student_id) LEFT JOIN a USING (student_id)
WHERE st.active AND st.class_id IS NOT NULL
