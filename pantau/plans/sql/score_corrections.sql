-- Keys whose score was submitted in two or more distinct versions.
WITH v AS (SELECT DISTINCT student_id, day, aspect_id, updated_at, score FROM assessments WHERE score IS NOT NULL),
k AS (SELECT student_id, day, aspect_id, count(*) AS versions FROM v GROUP BY ALL HAVING count(*) >= 2),
f AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id ORDER BY updated_at, score) = 1),
l AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                                                  ORDER BY updated_at DESC, score DESC) = 1)
SELECT k.student_id, k.day, k.aspect_id, CAST(k.versions AS BIGINT) AS versions, f.score AS first_score,
       l.score AS current_score, f.updated_at AS first_at, l.updated_at AS last_at, f.score <> l.score AS changed
FROM k JOIN f USING (student_id, day, aspect_id) JOIN l USING (student_id, day, aspect_id)
