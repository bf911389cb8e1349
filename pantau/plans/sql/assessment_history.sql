-- Every current score with aspect and teacher names.
WITH valid AS (SELECT * FROM assessments WHERE score IS NOT NULL),
latest AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
first AS (
  SELECT student_id, day, aspect_id, assessment_id AS first_id FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id ORDER BY created_at, assessment_id) = 1)
SELECT f.first_id AS assessment_id, l.student_id, l.day, l.aspect_id, a.name AS aspect_name, l.score, l.note,
       l.teacher_id, (SELECT min_by(u.name, u.user_id) FROM accounts u WHERE u.teacher_id = l.teacher_id) AS teacher_name
FROM latest l JOIN first f USING (student_id, day, aspect_id) LEFT JOIN aspects a USING (aspect_id)
