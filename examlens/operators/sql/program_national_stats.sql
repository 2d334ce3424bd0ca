SELECT upper(trim(program, ' ' || chr(9) || chr(13) || chr(10))) AS program_key, CAST(year AS INTEGER) AS year,
       CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT institution) AS BIGINT) AS institutions,
       avg(score_global) AS mean
FROM exam_scores WHERE program IS NOT NULL AND year IS NOT NULL
GROUP BY 1, 2
