-- Active students per school band of their mean since 1 March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
m AS (SELECT s.student_id,
        (SELECT sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) FROM cur_scores x
         WHERE x.student_id = s.student_id AND x.day >= DATE '2025-03-01' HAVING count(*) > 0) AS m
      FROM students s WHERE s.active),
b AS (SELECT CASE WHEN m >= 75 THEN 'berkembang_baik' WHEN m >= 60 THEN 'cukup_berkembang' ELSE 'perlu_intervensi' END AS band
      FROM m),
bands AS (SELECT * FROM (VALUES ('berkembang_baik'), ('cukup_berkembang'), ('perlu_intervensi')) t(band))
SELECT bands.band, CAST((SELECT count(*) FROM b WHERE b.band = bands.band) AS BIGINT) AS students FROM bands
