-- Per teacher account: classes, entries on 31 March 2025, and students (any state) in those classes.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1)
SELECT a.user_id, a.teacher_id, a.name,
  (SELECT string_agg(DISTINCT c.name, ', ' ORDER BY c.name COLLATE "binary") FROM class_teachers ct
   JOIN school_classes c USING (class_id) WHERE ct.teacher_id = a.teacher_id) AS class_names,
  CAST((SELECT count(DISTINCT class_id) FROM class_teachers ct WHERE ct.teacher_id = a.teacher_id) AS BIGINT) AS class_count,
  CAST((SELECT count(*) FROM cur_scores x WHERE x.teacher_id = a.teacher_id AND x.day = DATE '2025-03-31') AS BIGINT) AS entries_today,
  CAST((SELECT count(DISTINCT s.student_id) FROM class_teachers ct JOIN students s ON s.class_id = ct.class_id
        WHERE ct.teacher_id = a.teacher_id) AS BIGINT) AS student_count
FROM accounts a WHERE a.teacher_id IS NOT NULL
