-- Raw attendance rows with an unknown status, one per attendance id.
SELECT *, 'invalid_status' AS reason FROM attendance
WHERE lower(trim(status)) NOT IN ('hadir', 'sakit', 'izin', 'alpha') OR status IS NULL
QUALIFY row_number() OVER (PARTITION BY attendance_id ORDER BY created_at) = 1
