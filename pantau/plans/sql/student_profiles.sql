-- Detail page of every student for March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cur_att AS (
  SELECT student_id, day, remark, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
pg AS (SELECT student_id, user_id FROM guardianships WHERE is_primary
       QUALIFY row_number() OVER (PARTITION BY student_id ORDER BY link_id) = 1),
m AS (SELECT student_id, aspect_id, sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) AS mean
      FROM cur_scores WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY ALL),
c AS (SELECT student_id, status, count(*) AS n FROM cur_att WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
      GROUP BY ALL)
SELECT s.student_id, s.name, k.name AS class_name, k.school_year, k.level_name, u.name AS guardian_name,
       u.phone AS guardian_phone, u.email AS guardian_email,
       (SELECT list({'aspect_id': a.aspect_id, 'name': a.name, 'code': a.code,
                     'mean': CAST((SELECT mean FROM m WHERE m.student_id = s.student_id AND m.aspect_id = a.aspect_id) AS BIGINT)}
                    ORDER BY a.weight DESC, a.aspect_id) FROM aspects a) AS aspects,
       coalesce((SELECT list({'status': c.status, 'count': CAST(c.n AS BIGINT)}
                             ORDER BY list_position(['Hadir', 'Sakit', 'Izin', 'Alpha'], c.status))
                 FROM c WHERE c.student_id = s.student_id), []) AS attendance
FROM students s LEFT JOIN school_classes k ON k.class_id = s.class_id
LEFT JOIN pg ON pg.student_id = s.student_id LEFT JOIN accounts u ON u.user_id = pg.user_id
