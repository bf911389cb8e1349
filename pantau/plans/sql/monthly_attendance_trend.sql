-- Per class on the record and month, over the whole history.
WITH valid AS (
  SELECT * REPLACE (CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
                    WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status)
  FROM attendance WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')),
cur AS (SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1),
g AS (SELECT class_id, strftime(day, '%Y-%m') AS month, count(*) AS records, count(DISTINCT student_id) AS students,
             count(*) FILTER (WHERE status = 'Hadir') AS hadir, count(*) FILTER (WHERE status = 'Sakit') AS sakit,
             count(*) FILTER (WHERE status = 'Izin') AS izin, count(*) FILTER (WHERE status = 'Alpha') AS alpha
      FROM cur GROUP BY ALL)
SELECT g.class_id, g.month, c.name AS class_name, CAST(records AS BIGINT) AS records, CAST(students AS BIGINT) AS students,
       CAST(hadir AS BIGINT) AS hadir, CAST(sakit AS BIGINT) AS sakit, CAST(izin AS BIGINT) AS izin,
       CAST(alpha AS BIGINT) AS alpha, CAST((2000 * hadir + records) // (2 * records) AS DOUBLE) / 10 AS pct_present
FROM g LEFT JOIN school_classes c USING (class_id)
