-- Plans in the current layout with legacy targets folded in.
SELECT plan_id, student_id, teacher_id, semester, school_year, strengths, barriers, target_main, target_academic,
       target_motor,
       CASE WHEN target_communication IS NULL OR target_communication = '' THEN target_social ELSE target_communication END AS target_communication,
       CASE WHEN target_self_care IS NULL OR target_self_care = '' THEN target_behavior ELSE target_self_care END AS target_self_care,
       status, created_at, updated_at, goals
FROM plans
