-- One sentence per class on its March 2025 cognitive means.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
k AS (SELECT x.student_id, sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) AS k
      FROM cur_scores x JOIN aspects a USING (aspect_id)
      WHERE a.code = 'kognitif' AND x.day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY x.student_id),
st AS (SELECT s.class_id, coalesce(k.k, 0) AS k FROM students s LEFT JOIN k USING (student_id)
       WHERE s.active AND s.class_id IS NOT NULL),
agg AS (SELECT class_id, count(*) AS n, sum(k) AS total, count(*) FILTER (WHERE k < 60) AS needing FROM st GROUP BY class_id)
SELECT c.class_id, c.name AS class_name, CAST(coalesce(agg.n, 0) AS BIGINT) AS student_count,
  CASE WHEN agg.n > 0 THEN 'Kelas ' || c.name || ' menunjukkan ' ||
       CASE WHEN agg.total >= 70 * agg.n THEN 'peningkatan' ELSE 'perkembangan' END ||
       ' di aspek kognitif dan komunikasi. ' || agg.needing || ' siswa masih memerlukan perhatian lebih.'
       ELSE 'Belum ada siswa aktif pada kelas ' || c.name || ' untuk periode ini.' END AS narrative
FROM school_classes c LEFT JOIN agg USING (class_id)
