SELECT institution, metric, program, mean, n, CAST(row_number() OVER (PARTITION BY institution, metric ORDER BY mean DESC NULLS LAST, program ASC NULLS LAST) AS INTEGER) AS position FROM (
SELECT institution, program, 'score_citizenship' AS metric, round(avg(score_citizenship), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
UNION ALL
SELECT institution, program, 'score_writing' AS metric, round(avg(score_writing), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
UNION ALL
SELECT institution, program, 'score_english' AS metric, round(avg(score_english), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
UNION ALL
SELECT institution, program, 'score_reading' AS metric, round(avg(score_reading), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
UNION ALL
SELECT institution, program, 'score_quantitative' AS metric, round(avg(score_quantitative), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
UNION ALL
SELECT institution, program, 'score_global' AS metric, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores  GROUP BY institution, program HAVING count(*) > 10
)
