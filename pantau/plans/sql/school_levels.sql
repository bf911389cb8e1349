-- School levels with their classes and active classes.
SELECT level_id, min(level_name) AS level_name, CAST(count(*) AS BIGINT) AS classes,
       CAST(count(*) FILTER (WHERE active) AS BIGINT) AS active_classes
FROM school_classes GROUP BY level_id
