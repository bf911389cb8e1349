-- Every account with teacher fields and, for guardians, their first child.
WITH l AS (
  SELECT g.user_id, g.student_id, g.relationship FROM guardianships g
  JOIN students s ON s.student_id = g.student_id WHERE s.active
  QUALIFY row_number() OVER (PARTITION BY g.user_id ORDER BY g.link_id) = 1)
SELECT a.user_id, a.name, a.email, a.role, a.phone, a.photo, a.last_login, a.teacher_id, a.staff_no, a.specialty,
       CASE WHEN a.role = 'wali' THEN l.student_id END AS child_id,
       CASE WHEN a.role = 'wali' THEN s.name END AS child_name,
       CASE WHEN a.role = 'wali' THEN c.name END AS child_class_name,
       CASE WHEN a.role = 'wali' THEN l.relationship END AS relationship
FROM accounts a LEFT JOIN l ON l.user_id = a.user_id LEFT JOIN students s ON s.student_id = l.student_id
LEFT JOIN school_classes c ON c.class_id = s.class_id
