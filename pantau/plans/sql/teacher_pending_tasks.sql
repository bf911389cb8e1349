-- Up to three to-do rows per teacher account on 31 March 2025.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1),
mine AS (SELECT DISTINCT ct.teacher_id, s.student_id FROM class_teachers ct JOIN students s
         ON s.class_id = ct.class_id AND s.active),
prog AS (
  SELECT a.user_id, a.teacher_id,
    (SELECT count(*) FROM mine WHERE mine.teacher_id = a.teacher_id) AS total,
    (SELECT count(*) FROM mine WHERE mine.teacher_id = a.teacher_id AND EXISTS (
        SELECT 1 FROM cur_scores x WHERE x.student_id = mine.student_id AND x.day = DATE '2025-03-31')) AS scored,
    (SELECT count(*) FROM messages m WHERE m.recipient_id = a.user_id AND m.is_read = false) AS unread
  FROM accounts a WHERE a.teacher_id IS NOT NULL),
m AS (SELECT s.student_id, s.class_id,
        (SELECT sign(sum(score)) * ((2 * abs(sum(score)) + count(*)) // (2 * count(*))) FROM cur_scores x
         WHERE x.student_id = s.student_id AND x.day >= DATE '2025-03-01' HAVING count(*) > 0) AS m
      FROM students s WHERE s.active AND s.class_id IS NOT NULL),
cand AS (SELECT DISTINCT ct.teacher_id, m.student_id FROM class_teachers ct JOIN m ON m.class_id = ct.class_id
         WHERE m.m IS NULL OR m.m < 60),
risk AS (SELECT teacher_id, least(count(*), 5) AS c FROM cand GROUP BY teacher_id),
tasks AS (
  SELECT prog.user_id, prog.teacher_id, 'input_perkembangan' AS kind, 'Input perkembangan harian belum lengkap' AS title,
         (total - scored) || ' dari ' || total || ' siswa belum diinput hari ini' AS detail, total - scored AS n FROM prog
  UNION ALL
  SELECT user_id, teacher_id, 'pesan', 'Pesan belum dibaca', unread || ' pesan perlu ditindaklanjuti', unread FROM prog
  UNION ALL
  SELECT prog.user_id, prog.teacher_id, 'siswa', 'Siswa perlu perhatian', coalesce(risk.c, 0) || ' siswa perlu dipantau',
         coalesce(risk.c, 0) FROM prog LEFT JOIN risk USING (teacher_id))
SELECT user_id, teacher_id, kind, title, detail FROM tasks WHERE n > 0
