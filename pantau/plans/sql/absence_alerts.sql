-- Students whose three latest current records are all Alpha, with the message to the principal.
WITH cur_att AS (
  SELECT student_id, day, lower(trim(status)) AS st, recorded_by FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
ranked AS (SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY day DESC) AS rn FROM cur_att),
hit AS (SELECT student_id FROM ranked WHERE rn <= 3 GROUP BY student_id
        HAVING count(*) = 3 AND count(*) FILTER (WHERE st = 'alpha') = 3),
boss AS (SELECT min(user_id) AS recipient_id FROM accounts WHERE role = 'kepsek' HAVING min(user_id) IS NOT NULL)
SELECT r.student_id, r.day, r.recorded_by AS sender_id, boss.recipient_id,
       'Alert: Siswa Alpha 3x Berturut' AS subject,
       s.name || ' telah absen tanpa keterangan 3 hari berturut-turut.' AS body
FROM ranked r JOIN hit USING (student_id) JOIN students s USING (student_id) CROSS JOIN boss
WHERE r.rn = 1
