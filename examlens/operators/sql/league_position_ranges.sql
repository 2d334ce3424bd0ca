WITH long AS (
  FROM (
    SELECT year, institution, score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global
    FROM exam_scores WHERE year IS NOT NULL
  ) UNPIVOT INCLUDE NULLS (
    score FOR metric IN (score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global)
  )
), stats AS (
  SELECT year, metric, institution, count(*) AS n, avg(score) AS mean, stddev_samp(score) / sqrt(count(*)) AS se
  FROM long GROUP BY ALL HAVING count(*) > 30
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, metric ORDER BY round(mean, 0) DESC NULLS LAST, institution NULLS LAST) AS position
  FROM stats
)
SELECT a.year, a.metric, a.position::INTEGER AS position, a.institution, a.n, a.mean, a.se,
       (1 + count(*) FILTER (round(b.mean - a.mean, 6) > round(1.96 * sqrt(a.se ** 2 + b.se ** 2), 6)))::INTEGER AS best_position,
       (count(*) - count(*) FILTER (round(a.mean - b.mean, 6) > round(1.96 * sqrt(a.se ** 2 + b.se ** 2), 6)))::INTEGER AS worst_position
FROM ranked a JOIN ranked b USING (year, metric)
GROUP BY ALL
