-- Rows read and distinct rows per table.
SELECT 'aspects' AS "table", CAST(count(*) AS BIGINT) AS row_count, CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM aspects)) AS BIGINT) AS distinct_row_count FROM aspects
UNION ALL SELECT 'accounts', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts)) FROM accounts
UNION ALL SELECT 'school_classes', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM school_classes)) FROM school_classes
UNION ALL SELECT 'class_teachers', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM class_teachers)) FROM class_teachers
UNION ALL SELECT 'students', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM students)) FROM students
UNION ALL SELECT 'guardianships', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM guardianships)) FROM guardianships
UNION ALL SELECT 'assessments', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM assessments)) FROM assessments
UNION ALL SELECT 'attendance', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM attendance)) FROM attendance
UNION ALL SELECT 'plans', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM plans)) FROM plans
UNION ALL SELECT 'messages', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM messages)) FROM messages
UNION ALL SELECT 'announcements', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM announcements)) FROM announcements
UNION ALL SELECT 'activity_log', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM activity_log)) FROM activity_log
