-- March 2025 entries per teacher against five per active student in their classes.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
e AS (SELECT teacher_id, count(*) AS entries, max(day) AS last_entry FROM cur_scores
      WHERE day BETWEEN DATE '2025-03-01' AND DATE '2025-03-31' GROUP BY teacher_id),
st AS (SELECT ct.teacher_id, count(DISTINCT s.student_id) AS students FROM class_teachers ct
       JOIN students s ON s.class_id = ct.class_id AND s.active GROUP BY ct.teacher_id),
base AS (
  SELECT a.user_id, a.teacher_id, a.name,
         (SELECT string_agg(DISTINCT c.name, ', ' ORDER BY c.name COLLATE "binary") FROM class_teachers ct
          JOIN school_classes c USING (class_id) WHERE ct.teacher_id = a.teacher_id) AS class_names,
         CAST(coalesce(e.entries, 0) AS BIGINT) AS entries, CAST(coalesce(st.students, 0) AS BIGINT) AS students,
         e.last_entry
  FROM accounts a LEFT JOIN e USING (teacher_id) LEFT JOIN st USING (teacher_id)
  WHERE a.teacher_id IS NOT NULL)
SELECT user_id, teacher_id, name, class_names, entries, students,
       CAST(CASE WHEN students > 0 THEN (200 * entries + 5 * students) // (10 * students) END AS BIGINT) AS pct,
       last_entry,
       CASE WHEN students > 0 AND 10 * entries >= 9 * 5 * students THEN 'Baik'
            WHEN students > 0 AND 10 * entries >= 6 * 5 * students THEN 'Cukup' ELSE 'Perlu Perhatian' END AS band
FROM base
