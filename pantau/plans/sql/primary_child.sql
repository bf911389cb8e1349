-- Per guardian, the active child with the lowest link id.
WITH l AS (
  SELECT g.user_id, g.link_id, g.student_id, g.relationship FROM guardianships g
  JOIN students s ON s.student_id = g.student_id WHERE s.active
  QUALIFY row_number() OVER (PARTITION BY g.user_id ORDER BY g.link_id) = 1)
SELECT l.user_id, l.link_id, l.student_id, s.name AS student_name, s.class_id, c.name AS class_name, l.relationship
FROM l JOIN students s USING (student_id) LEFT JOIN school_classes c ON c.class_id = s.class_id
