-- Per teacher and month over the whole history.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1)
SELECT teacher_id, strftime(day, '%Y-%m') AS month,
       (SELECT min_by(u.name, u.user_id) FROM accounts u WHERE u.teacher_id = x.teacher_id) AS teacher_name,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT student_id) AS BIGINT) AS students,
       CAST(count(DISTINCT day) AS BIGINT) AS active_days,
       CAST(sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) AS BIGINT) AS mean_score
FROM cur_scores x GROUP BY teacher_id, strftime(day, '%Y-%m')
