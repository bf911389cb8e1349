-- Per plan of a student with a class: goal count and goals achieved.
SELECT p.plan_id, s.class_id, p.student_id, s.name AS student_name, s.special_need,
       (SELECT min_by(u.name, u.user_id) FROM accounts u WHERE u.teacher_id = p.teacher_id) AS teacher_name,
       p.semester, p.school_year, p.status, p.target_main, p.target_academic, p.target_motor, p.target_communication,
       p.target_self_care, CAST(len(p.goals) AS BIGINT) AS goal_count,
       CAST(len(list_filter(p.goals, lambda g: g.status = 'Tercapai')) AS BIGINT) AS achieved
FROM plans p JOIN students s ON s.student_id = p.student_id
WHERE s.class_id IS NOT NULL
