-- Monthly recap of every active student for March 2025, written as a plain
-- join-then-group over the current facts.
WITH cur_scores AS (
  SELECT * FROM assessments WHERE score IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                             ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1
),
cur_att AS (
  SELECT student_id, day,
         CASE lower(trim(status)) WHEN 'hadir' THEN 'Hadir' WHEN 'sakit' THEN 'Sakit'
              WHEN 'izin' THEN 'Izin' WHEN 'alpha' THEN 'Alpha' END AS status
  FROM attendance
  WHERE lower(trim(status)) IN ('hadir', 'sakit', 'izin', 'alpha')
  QUALIFY row_number() OVER (PARTITION BY student_id, day ORDER BY created_at DESC, attendance_id DESC) = 1
),
att AS (
  SELECT student_id, count(*) AS n, count(*) FILTER (WHERE status = 'Hadir') AS h
  FROM cur_att WHERE day >= DATE '2025-03-01' AND day < DATE '2025-04-01' GROUP BY student_id
),
sc AS (
  SELECT s.student_id, a.code, sum(s.score) AS total, count(*) AS n
  FROM cur_scores s JOIN aspects a USING (aspect_id)
  WHERE s.day >= DATE '2025-03-01' AND s.day < DATE '2025-04-01'
  GROUP BY s.student_id, a.code
),
means AS (
  SELECT student_id, code,
         CAST(sign(total) * ((2 * abs(total) + n) // (2 * n)) AS BIGINT) AS m
  FROM sc
),
wide AS (
  SELECT st.student_id, st.student_no, st.name, st.class_id, c.name AS class_name,
         CASE WHEN att.n > 0 THEN CAST((200 * att.h + att.n) // (2 * att.n) AS BIGINT) END AS pct_present,
         (SELECT m FROM means WHERE means.student_id = st.student_id AND code = 'kognitif') AS kognitif,
         (SELECT m FROM means WHERE means.student_id = st.student_id AND code = 'sosial') AS sosial,
         (SELECT m FROM means WHERE means.student_id = st.student_id AND code = 'motorik') AS motorik,
         (SELECT m FROM means WHERE means.student_id = st.student_id AND code = 'komunikasi') AS komunikasi,
         (SELECT m FROM means WHERE means.student_id = st.student_id AND code = 'bina_diri') AS bina_diri
  FROM students st
  LEFT JOIN school_classes c ON c.class_id = st.class_id
  LEFT JOIN att ON att.student_id = st.student_id
  WHERE st.active
)
SELECT *,
  CASE WHEN kognitif IS NULL THEN '-' WHEN kognitif >= 80 THEN 'Baik' WHEN kognitif >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS kognitif_band,
  CASE WHEN sosial IS NULL THEN '-' WHEN sosial >= 80 THEN 'Baik' WHEN sosial >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS sosial_band,
  CASE WHEN motorik IS NULL THEN '-' WHEN motorik >= 80 THEN 'Baik' WHEN motorik >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS motorik_band,
  CASE WHEN komunikasi IS NULL THEN '-' WHEN komunikasi >= 80 THEN 'Baik' WHEN komunikasi >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS komunikasi_band,
  CASE WHEN bina_diri IS NULL THEN '-' WHEN bina_diri >= 80 THEN 'Baik' WHEN bina_diri >= 60 THEN 'Cukup' ELSE 'Perlu Latihan' END AS bina_diri_band
FROM wide
