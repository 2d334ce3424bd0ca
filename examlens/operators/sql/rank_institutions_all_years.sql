SELECT CAST(year AS INTEGER) AS year, metric, CAST(row_number() OVER (PARTITION BY year, metric ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST) AS INTEGER) AS position, institution, mean, n FROM (
SELECT year, institution, 'score_citizenship' AS metric, round(avg(score_citizenship), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
UNION ALL
SELECT year, institution, 'score_writing' AS metric, round(avg(score_writing), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
UNION ALL
SELECT year, institution, 'score_english' AS metric, round(avg(score_english), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
UNION ALL
SELECT year, institution, 'score_reading' AS metric, round(avg(score_reading), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
UNION ALL
SELECT year, institution, 'score_quantitative' AS metric, round(avg(score_quantitative), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
UNION ALL
SELECT year, institution, 'score_global' AS metric, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
)
