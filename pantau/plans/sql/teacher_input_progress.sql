-- Per teacher account: active students in their classes, scored on 31 March 2025 by anyone, unread messages.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
mine AS (SELECT DISTINCT ct.teacher_id, s.student_id FROM class_teachers ct JOIN students s
         ON s.class_id = ct.class_id AND s.active)
SELECT a.user_id, a.teacher_id,
  CAST((SELECT count(*) FROM mine WHERE mine.teacher_id = a.teacher_id) AS BIGINT) AS total_students,
  CAST((SELECT count(*) FROM mine WHERE mine.teacher_id = a.teacher_id AND EXISTS (
        SELECT 1 FROM cur_scores x WHERE x.student_id = mine.student_id AND x.day = DATE '2025-03-31')) AS BIGINT) AS scored_today,
  CAST((SELECT count(*) FROM messages m WHERE m.recipient_id = a.user_id AND m.is_read = false) AS BIGINT) AS unread
FROM accounts a WHERE a.teacher_id IS NOT NULL
