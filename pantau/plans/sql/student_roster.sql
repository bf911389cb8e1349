-- Every student with class, primary guardian and Alpha records since 1 March 2025.
WITH cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
pg AS (
  SELECT student_id, user_id FROM guardianships WHERE is_primary
  QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY link_id) = 1)
SELECT s.student_id, s.student_no, s.name, s.class_id, c.name AS class_name, c.school_year, s.active,
       a.name AS guardian_name,
       CAST((SELECT count(*) FROM cur_att x WHERE x.student_id = s.student_id AND x.st = 'alpha'
             AND x.day >= DATE '2025-03-01') AS BIGINT) AS alpha_30
FROM students s LEFT JOIN school_classes c ON c.class_id = s.class_id
LEFT JOIN pg ON pg.student_id = s.student_id LEFT JOIN accounts a ON a.user_id = pg.user_id
