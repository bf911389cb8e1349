-- Students each active account may see.
SELECT DISTINCT a.user_id AS viewer_id, s.student_id
FROM accounts a JOIN students s ON a.role IN ('admin', 'kepsek')
WHERE a.active
UNION
SELECT DISTINCT a.user_id, s.student_id
FROM accounts a JOIN class_teachers ct ON ct.teacher_id = a.teacher_id JOIN students s ON s.class_id = ct.class_id
WHERE a.active AND a.role = 'guru'
UNION
SELECT DISTINCT a.user_id, g.student_id
FROM accounts a JOIN guardianships g ON g.user_id = a.user_id
WHERE a.active AND a.role = 'wali'
