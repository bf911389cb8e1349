WITH score AS (
    SELECT * FROM assessments
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                               ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1
), known AS (
    SELECT * REPLACE (upper(trim(status)[1:1]) || lower(trim(status)[2:]) AS status) FROM attendance
    WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
), presence AS (
    SELECT * FROM known
    QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1
), g AS (
    SELECT l.student_id, list({'link_id': l.link_id, 'user_id': l.user_id, 'name': a.name,
                               'relationship': l.relationship, 'is_primary': l.is_primary} ORDER BY l.link_id) AS v
    FROM guardianships l LEFT JOIN accounts a USING (user_id) GROUP BY 1
), s AS (
    SELECT student_id, list({'day': day, 'aspect_id': aspect_id, 'score': score, 'note': note,
                             'teacher_id': teacher_id} ORDER BY day, aspect_id) AS v
    FROM score GROUP BY 1
), p AS (
    SELECT student_id, list({'day': day, 'status': status, 'remark': remark, 'class_id': class_id} ORDER BY day) AS v
    FROM presence GROUP BY 1
), r AS (
    SELECT student_id, list({'plan_id': plan_id, 'school_year': school_year, 'semester': semester, 'status': status,
                             'target_main': target_main, 'goal_count': CAST(len(goals) AS INTEGER)} ORDER BY plan_id) AS v
    FROM plans GROUP BY 1
)
SELECT st.student_id, st.student_no, st.name, st.birth_date, st.gender, st.special_need, st.active,
       c.name AS class_name, coalesce(g.v, []) AS guardians, coalesce(s.v, []) AS scores,
       coalesce(p.v, []) AS attendance, coalesce(r.v, []) AS plans
FROM students st
LEFT JOIN school_classes c USING (class_id)
LEFT JOIN g USING (student_id)
LEFT JOIN s USING (student_id)
LEFT JOIN p USING (student_id)
LEFT JOIN r USING (student_id)
