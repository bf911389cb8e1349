-- Current attendance with student and recorder names.
WITH valid AS (
  SELECT * REPLACE (CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
                    WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status)
  FROM attendance WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')),
latest AS (SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
first AS (SELECT student_id, day, attendance_id AS first_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at, attendance_id) = 1)
SELECT f.first_id AS attendance_id, l.student_id, s.name AS student_name, l.class_id, l.day, l.status, l.remark,
       l.recorded_by, u.name AS recorder_name
FROM latest l JOIN first f USING (student_id, day) LEFT JOIN students s USING (student_id)
LEFT JOIN accounts u ON u.user_id = l.recorded_by
