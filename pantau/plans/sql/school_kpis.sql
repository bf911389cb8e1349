-- One-row principal summary.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1)
SELECT
  CAST((SELECT count(*) FROM students WHERE active) AS BIGINT) AS students,
  CAST((SELECT count(*) FROM accounts WHERE teacher_id IS NOT NULL AND active) AS BIGINT) AS teachers,
  CAST((SELECT count(*) FROM accounts WHERE teacher_id IS NOT NULL AND active AND specialty = 'Terapis') AS BIGINT) AS therapists,
  CAST(coalesce((SELECT (200 * count(*) FILTER (WHERE status = 'Hadir') + count(*)) // (2 * count(*)) FROM cur_att
                 WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' HAVING count(*) > 0), 0) AS BIGINT) AS pct_present,
  CAST(coalesce((SELECT sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) FROM cur_scores
                 WHERE day >= DATE '2025-03-01' HAVING count(*) > 0), 0) AS BIGINT) AS mean_score
