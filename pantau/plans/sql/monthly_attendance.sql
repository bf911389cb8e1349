-- March 2025 zero-filled status counts per active student with a class.
WITH cur_att AS (
  SELECT student_id, day, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1)
SELECT s.student_id, s.name, s.class_id, c.name AS class_name,
  CAST(count(a.day) FILTER (WHERE a.status = 'Hadir') AS BIGINT) AS hadir,
  CAST(count(a.day) FILTER (WHERE a.status = 'Sakit') AS BIGINT) AS sakit,
  CAST(count(a.day) FILTER (WHERE a.status = 'Izin') AS BIGINT) AS izin,
  CAST(count(a.day) FILTER (WHERE a.status = 'Alpha') AS BIGINT) AS alpha,
  CAST(count(a.day) AS BIGINT) AS total_days
FROM students s LEFT JOIN school_classes c ON c.class_id = s.class_id
LEFT JOIN cur_att a ON a.student_id = s.student_id AND a.day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
WHERE s.active AND s.class_id IS NOT NULL
GROUP BY s.student_id, s.name, s.class_id, c.name
