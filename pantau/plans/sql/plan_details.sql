-- Plans with names, legacy targets folded in, and goals ordered by id with aspect names.
SELECT p.plan_id, p.student_id, s.name AS student_name, c.name AS class_name, p.teacher_id,
       (SELECT min_by(u.name, u.user_id) FROM accounts u WHERE u.teacher_id = p.teacher_id) AS teacher_name,
       p.semester, p.school_year, p.status, p.strengths, p.barriers, p.target_main, p.target_academic, p.target_motor,
       CASE WHEN p.target_communication IS NULL OR p.target_communication = '' THEN p.target_social ELSE p.target_communication END AS target_communication,
       CASE WHEN p.target_self_care IS NULL OR p.target_self_care = '' THEN p.target_behavior ELSE p.target_self_care END AS target_self_care,
       p.created_at,
       coalesce((SELECT list({'id': g.id, 'aspect_id': g.aspect_id,
                              'aspect_name': (SELECT a.name FROM aspects a WHERE a.aspect_id = g.aspect_id),
                              'target': g.target, 'progress': g.progress, 'status': g.status, 'note': g.note}
                             ORDER BY g.id)
                 FROM (SELECT unnest(p.goals) AS g)), []) AS goals
FROM plans p LEFT JOIN students s ON s.student_id = p.student_id LEFT JOIN school_classes c ON c.class_id = s.class_id
