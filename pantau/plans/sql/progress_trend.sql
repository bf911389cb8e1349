-- Per student and active aspect: mean since 1 March 2025 against 30 Jan to 1 Mar 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
g AS (
  SELECT s.student_id, a.aspect_id, a.name AS aspect_name, a.code FROM students s CROSS JOIN aspects a WHERE a.active),
m AS (
  SELECT g.*,
    (SELECT sum(score) FROM cur_scores x WHERE x.student_id = g.student_id AND x.aspect_id = g.aspect_id
       AND x.day >= DATE '2025-03-01') AS rs,
    (SELECT count(*) FROM cur_scores x WHERE x.student_id = g.student_id AND x.aspect_id = g.aspect_id
       AND x.day >= DATE '2025-03-01') AS rn,
    (SELECT sum(score) FROM cur_scores x WHERE x.student_id = g.student_id AND x.aspect_id = g.aspect_id
       AND x.day BETWEEN DATE '2025-01-30' AND DATE '2025-03-01') AS ps,
    (SELECT count(*) FROM cur_scores x WHERE x.student_id = g.student_id AND x.aspect_id = g.aspect_id
       AND x.day BETWEEN DATE '2025-01-30' AND DATE '2025-03-01') AS pn
  FROM g),
r AS (
  SELECT student_id, aspect_id, aspect_name, code,
    CASE WHEN rn > 0 THEN CAST(sign(rs) * ((20 * abs(rs) + rn) // (2 * rn)) AS DOUBLE) / 10 END AS recent,
    CASE WHEN pn > 0 THEN CAST(sign(ps) * ((20 * abs(ps) + pn) // (2 * pn)) AS DOUBLE) / 10 END AS previous
  FROM m)
SELECT *, CASE WHEN recent IS NULL OR previous IS NULL THEN 'Belum ada data' WHEN recent > previous THEN 'Naik'
               WHEN recent < previous THEN 'Lambat' ELSE 'Stabil' END AS trend
FROM r
