-- One row per goal with its position in the plan's list.
SELECT p.plan_id, CAST(g.pos - 1 AS INTEGER) AS position, p.student_id, p.teacher_id, p.semester, p.school_year,
       p.status AS plan_status, g.goal.id AS goal_id, g.goal.aspect_id AS aspect_id, g.goal.target AS target,
       g.goal.progress AS progress, g.goal.status AS goal_status, g.goal.note AS note, g.goal.updated_at AS updated_at
FROM plans p, (SELECT unnest(p.goals) AS goal, unnest(range(1, len(p.goals) + 1)) AS pos) g
