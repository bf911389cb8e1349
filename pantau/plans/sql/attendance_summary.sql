-- Per student over the whole history: totals, percent present and records newest first.
WITH cur_att AS (
  SELECT student_id, day, remark, CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
agg AS (SELECT student_id, count(*) AS n, count(*) FILTER (WHERE status = 'Hadir') AS hadir,
               count(*) FILTER (WHERE status = 'Sakit') AS sakit, count(*) FILTER (WHERE status = 'Izin') AS izin,
               count(*) FILTER (WHERE status = 'Alpha') AS alpha,
               list({'day': day, 'status': status, 'remark': remark} ORDER BY day DESC) AS records
        FROM cur_att GROUP BY student_id)
SELECT s.student_id, CAST(coalesce(agg.n, 0) AS BIGINT) AS total_days, CAST(agg.hadir AS BIGINT) AS hadir,
       CAST(agg.sakit AS BIGINT) AS sakit, CAST(agg.izin AS BIGINT) AS izin, CAST(agg.alpha AS BIGINT) AS alpha,
       CASE WHEN agg.n > 0 THEN CAST((2000 * agg.hadir + agg.n) // (2 * agg.n) AS DOUBLE) / 10 END AS pct_present,
       coalesce(agg.records, []) AS records
FROM students s LEFT JOIN agg USING (student_id)
