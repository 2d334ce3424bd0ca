SELECT i.institution, 'score_citizenship' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_citizenship) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_citizenship) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
UNION ALL
SELECT i.institution, 'score_writing' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_writing) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_writing) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
UNION ALL
SELECT i.institution, 'score_english' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_english) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_english) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
UNION ALL
SELECT i.institution, 'score_reading' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_reading) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_reading) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
UNION ALL
SELECT i.institution, 'score_quantitative' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_quantitative) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_quantitative) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
UNION ALL
SELECT i.institution, 'score_global' AS metric, CAST(i.year AS INTEGER) AS year, i.mean, n.mean AS national_mean, i.mean - n.mean AS gap, i.cnt AS n_institution, n.cnt AS n_national FROM (SELECT institution, year, avg(score_global) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL GROUP BY ALL) i JOIN (SELECT year, avg(score_global) AS mean, CAST(count(*) AS BIGINT) AS cnt FROM exam_scores WHERE year IS NOT NULL GROUP BY ALL) n USING (year) WHERE i.mean IS NOT NULL
