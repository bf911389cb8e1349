-- Raw score rows referring to a missing aspect or student.
SELECT a.*, CASE WHEN NOT EXISTS (SELECT 1 FROM aspects x WHERE x.aspect_id = a.aspect_id) THEN 'unknown_aspect'
                 ELSE 'unknown_student' END AS reason
FROM assessments a
WHERE NOT EXISTS (SELECT 1 FROM aspects x WHERE x.aspect_id = a.aspect_id)
   OR NOT EXISTS (SELECT 1 FROM students s WHERE s.student_id = a.student_id)
