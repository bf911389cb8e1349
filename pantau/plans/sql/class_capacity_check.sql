-- Active classes over capacity (NULL capacity counts as 10).
WITH n AS (SELECT class_id, count(*) AS students FROM students WHERE active AND class_id IS NOT NULL GROUP BY class_id)
SELECT c.class_id, c.name AS class_name, c.school_year, CAST(coalesce(c.capacity, 10) AS INTEGER) AS capacity,
       CAST(n.students AS BIGINT) AS students, CAST(n.students - coalesce(c.capacity, 10) AS BIGINT) AS over
FROM school_classes c JOIN n USING (class_id)
WHERE c.active AND n.students > coalesce(c.capacity, 10)
