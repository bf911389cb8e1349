-- Every class with its active students and homeroom teacher (lowest teacher id when several).
WITH hr AS (SELECT class_id, min(teacher_id) AS tid FROM class_teachers WHERE homeroom GROUP BY class_id)
SELECT c.class_id, c.name, c.level_id, c.level_name, c.school_year, c.capacity, c.active,
       CAST((SELECT count(*) FROM students s WHERE s.class_id = c.class_id AND s.active) AS BIGINT) AS student_count,
       hr.tid AS homeroom_teacher_id,
       (SELECT min_by(a.name, a.user_id) FROM accounts a WHERE a.teacher_id = hr.tid) AS homeroom_name
FROM school_classes c LEFT JOIN hr USING (class_id)
