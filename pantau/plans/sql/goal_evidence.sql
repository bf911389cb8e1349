WITH current AS (
    SELECT student_id, aspect_id, day, score
    FROM assessments
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY student_id, day, aspect_id
                               ORDER BY updated_at DESC, score DESC, assessment_id DESC) = 1
), goal AS (
    SELECT plan_id, student_id, school_year, semester, unnest(goals) AS g,
           unnest(range(len(goals))) AS position
    FROM plans
), dated AS (
    SELECT *, CASE WHEN NOT regexp_full_match(school_year, '[0-9]{4}/[0-9]{4}') THEN NULL
                   WHEN semester = '1' THEN try_cast(school_year[1:4] || '-07-01' AS DATE)
                   WHEN semester = '2' THEN try_cast(school_year[6:9] || '-01-01' AS DATE) END AS first_day
    FROM goal
)
SELECT d.plan_id, CAST(d.position AS INTEGER) AS position, d.student_id, d.g.id AS goal_id,
       d.g.aspect_id AS aspect_id, d.g.progress AS progress, d.g.status AS status,
       count(c.day) AS score_count, avg(c.score) AS mean_score,
       CASE WHEN count(c.day) > 1 THEN CAST(arg_max(c.score, c.day) - arg_min(c.score, c.day) AS INTEGER) END AS change
FROM dated d
LEFT JOIN current c ON c.student_id = d.student_id AND c.aspect_id = d.g.aspect_id
     AND c.day >= d.first_day AND c.day < d.first_day + INTERVAL 6 MONTH
GROUP BY ALL
