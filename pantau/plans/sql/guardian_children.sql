-- Per distinct guardian link: child, class, 30-day mean and band, March presence and today's status.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
l AS (SELECT DISTINCT user_id, student_id, relationship FROM guardianships),
m AS (SELECT student_id, sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) AS m
      FROM cur_scores WHERE day >= DATE '2025-03-01' GROUP BY student_id)
SELECT l.user_id, l.student_id, l.relationship, s.name, s.student_no, s.class_id, c.name AS class_name,
  CAST(m.m AS BIGINT) AS mean_score,
  CASE WHEN m.m >= 75 THEN 'Berkembang' WHEN m.m >= 60 THEN 'Cukup Berkembang' ELSE 'Perlu Intervensi' END AS band,
  CAST((SELECT count(*) FROM cur_att a WHERE a.student_id = l.student_id AND month(a.day) = 3 AND a.status = 'Hadir') AS BIGINT) AS hadir,
  CAST((SELECT count(*) FROM cur_att a WHERE a.student_id = l.student_id AND month(a.day) = 3) AS BIGINT) AS total_days,
  (SELECT a.status FROM cur_att a WHERE a.student_id = l.student_id AND a.day = DATE '2025-03-31') AS today_status
FROM l JOIN students s ON s.student_id = l.student_id LEFT JOIN school_classes c ON c.class_id = s.class_id
LEFT JOIN m ON m.student_id = l.student_id
