-- Teacher and guardian accounts sharing a child in one of the teacher's classes.
SELECT DISTINCT a.user_id AS teacher_user_id, g.user_id AS guardian_user_id
FROM class_teachers ct
JOIN accounts a ON a.teacher_id = ct.teacher_id
JOIN students s ON s.class_id = ct.class_id
JOIN guardianships g ON g.student_id = s.student_id
