-- Per active class with active students and weekday from 4 to 31 March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-03-04', DATE '2025-04-01', INTERVAL 1 DAY) t(d)
         WHERE isodow(d) <= 5),
cls AS (SELECT c.class_id, count(*) AS active_students FROM school_classes c JOIN students s
        ON s.class_id = c.class_id AND s.active WHERE c.active GROUP BY c.class_id)
SELECT cls.class_id, days.day, CAST(cls.active_students AS BIGINT) AS active_students,
       CAST((SELECT count(DISTINCT s.student_id) FROM students s JOIN cur_scores x ON x.student_id = s.student_id
             WHERE s.class_id = cls.class_id AND s.active AND x.day = days.day) AS BIGINT) AS scored,
       CAST((200 * (SELECT count(DISTINCT s.student_id) FROM students s JOIN cur_scores x ON x.student_id = s.student_id
             WHERE s.class_id = cls.class_id AND s.active AND x.day = days.day) + cls.active_students)
            // (2 * cls.active_students) AS BIGINT) AS pct
FROM cls CROSS JOIN days
