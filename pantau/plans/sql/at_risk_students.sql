-- Per teacher, five lowest-id active students of their classes with a missing or low 30-day mean.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
m AS (SELECT s.*,
        (SELECT sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) FROM cur_scores x
         WHERE x.student_id = s.student_id AND x.day >= DATE '2025-03-01' HAVING count(*) > 0) AS m
      FROM students s WHERE s.active AND s.class_id IS NOT NULL),
cand AS (SELECT DISTINCT ct.teacher_id, m.* FROM class_teachers ct JOIN m ON m.class_id = ct.class_id
         WHERE m.m IS NULL OR m.m < 60),
top AS (SELECT * FROM cand QUALIFY row_number() OVER (PARTITION BY teacher_id ORDER BY student_id) <= 5)
SELECT top.teacher_id, top.student_id, top.student_no, top.name, top.special_need, top.class_id,
       c.name AS class_name, CAST(top.m AS BIGINT) AS mean_score,
       CAST((SELECT count(*) FROM cur_att a WHERE a.student_id = top.student_id AND a.status = 'Hadir'
             AND month(a.day) = 3) AS BIGINT) AS hadir
FROM top LEFT JOIN school_classes c ON c.class_id = top.class_id
