-- Per active class with active students: pooled mean since 1 March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
cls AS (SELECT DISTINCT c.class_id, c.name FROM school_classes c JOIN students s ON s.class_id = c.class_id AND s.active
        WHERE c.active),
agg AS (SELECT s.class_id, sum(x.score) AS t, count(*) AS n FROM students s JOIN cur_scores x USING (student_id)
        WHERE s.active AND x.day >= DATE '2025-03-01' GROUP BY s.class_id)
SELECT cls.class_id, cls.name AS class_name,
       CAST(CASE WHEN n > 0 THEN sign(t) * ((2 * abs(t) + n) // (2 * n)) END AS BIGINT) AS mean_score
FROM cls LEFT JOIN agg USING (class_id)
