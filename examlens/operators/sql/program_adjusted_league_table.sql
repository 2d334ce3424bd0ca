WITH long AS (
  UNPIVOT (
    SELECT year, institution, upper(trim(program, ' ' || chr(9) || chr(13) || chr(10))) AS program_key,
           score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global
    FROM exam_scores WHERE year IS NOT NULL AND institution IS NOT NULL AND program IS NOT NULL
  ) ON score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global
  INTO NAME metric VALUE score
), own AS (
  SELECT year, metric, program_key, institution, count(*) AS n, sum(score) AS total FROM long GROUP BY ALL
), compared AS (
  SELECT a.year, a.metric, a.program_key, a.institution, a.n, a.total, sum(b.total) / sum(b.n) AS elsewhere
  FROM own a JOIN own b ON a.year = b.year AND a.metric = b.metric AND a.program_key = b.program_key AND a.institution <> b.institution
  GROUP BY ALL
), means AS (
  SELECT year, metric, institution, sum(n)::BIGINT AS n, sum(total) / sum(n) AS mean, sum(n * elsewhere) / sum(n) AS expected
  FROM compared GROUP BY ALL HAVING sum(n) > 30
)
SELECT year, metric,
       row_number() OVER (PARTITION BY year, metric ORDER BY round(mean - expected, 6) DESC, institution)::INTEGER AS position,
       institution, n, mean, expected, mean - expected AS gap
FROM means
