-- Longest and open runs of consecutive Alpha records per student (gaps and islands).
WITH cur_att AS (
  SELECT student_id, day, lower(trim(status)) = 'alpha' AS a FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY student_id ORDER BY day)
          - row_number() OVER (PARTITION BY student_id, a ORDER BY day) AS island
  FROM cur_att),
runs AS (SELECT student_id, island, count(*) AS len, max(day) AS end_day FROM numbered WHERE a GROUP BY ALL),
per AS (SELECT student_id, count(*) AS records, max(day) AS last_day FROM cur_att GROUP BY student_id)
SELECT per.student_id, CAST(per.records AS BIGINT) AS records,
       CAST(coalesce((SELECT max(len) FROM runs WHERE runs.student_id = per.student_id), 0) AS BIGINT) AS longest_alpha_run,
       CAST(coalesce((SELECT len FROM runs WHERE runs.student_id = per.student_id AND runs.end_day = per.last_day), 0) AS BIGINT) AS open_alpha_run,
       per.last_day
FROM per
