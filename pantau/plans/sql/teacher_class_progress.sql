-- Per assignment of an active class: active students and how many this teacher scored on 31 March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1)
SELECT ct.teacher_id, ct.class_id, c.name AS class_name, ct.homeroom,
  CAST((SELECT count(*) FROM students s WHERE s.class_id = ct.class_id AND s.active) AS BIGINT) AS student_count,
  CAST((SELECT count(DISTINCT s.student_id) FROM students s JOIN cur_scores x ON x.student_id = s.student_id
        WHERE s.class_id = ct.class_id AND s.active AND x.day = DATE '2025-03-31' AND x.teacher_id = ct.teacher_id)
       AS BIGINT) AS scored_today
FROM class_teachers ct JOIN school_classes c ON c.class_id = ct.class_id AND c.active
