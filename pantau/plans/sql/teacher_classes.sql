-- Per assignment of an active class: level, students, this teacher's entries there today, unread messages.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1)
SELECT ct.teacher_id, ct.class_id, c.name AS class_name, c.level_name, c.school_year, ct.homeroom,
  CAST((SELECT count(*) FROM students s WHERE s.class_id = ct.class_id AND s.active) AS BIGINT) AS student_count,
  CAST((SELECT count(*) FROM cur_scores x JOIN students s ON s.student_id = x.student_id
        WHERE s.class_id = ct.class_id AND x.teacher_id = ct.teacher_id AND x.day = DATE '2025-03-31') AS BIGINT) AS entries_today,
  CAST(coalesce((SELECT count(*) FROM messages m WHERE m.is_read = false AND m.recipient_id =
        (SELECT min(u.user_id) FROM accounts u WHERE u.teacher_id = ct.teacher_id)), 0) AS BIGINT) AS unread_messages
FROM class_teachers ct JOIN school_classes c ON c.class_id = ct.class_id AND c.active
