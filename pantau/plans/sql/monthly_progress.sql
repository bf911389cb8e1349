-- Per student, month and aspect since 31 October 2024: mean to one place.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
m AS (SELECT student_id, strftime(day, '%Y-%m') AS month_key, strftime(day, '%b') AS month_label, aspect_id,
             sum(score) AS s, count(*) AS n
      FROM cur_scores WHERE day >= DATE '2024-10-31' GROUP BY ALL)
SELECT m.student_id, m.month_key, m.month_label, m.aspect_id, a.name AS aspect_name, a.code,
       CAST(sign(s) * ((20 * abs(s) + n) // (2 * n)) AS DOUBLE) / 10 AS mean
FROM m JOIN aspects a USING (aspect_id)
