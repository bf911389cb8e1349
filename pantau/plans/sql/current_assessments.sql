-- Current score table: latest version per (student, day, aspect); id and creation time of the first version.
WITH valid AS (SELECT * FROM assessments WHERE score IS NOT NULL),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
first AS (
  SELECT student_id, day, aspect_id, assessment_id AS first_id, created_at AS first_created FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id ORDER BY created_at, assessment_id) = 1)
SELECT f.first_id AS assessment_id, l.student_id, l.teacher_id, l.day, l.aspect_id, l.score, l.note,
       f.first_created AS created_at, l.updated_at
FROM latest l JOIN first f USING (student_id, day, aspect_id)
