-- (student, account) pairs linked more than once.
SELECT student_id, user_id, CAST(count(*) AS BIGINT) AS links, min(link_id) AS first_link_id,
       max(link_id) AS last_link_id, max(link_id) FILTER (WHERE is_primary) AS primary_link_id,
       string_agg(DISTINCT relationship, ', ' ORDER BY relationship COLLATE "binary") AS relationships
FROM guardianships GROUP BY student_id, user_id HAVING count(*) >= 2
