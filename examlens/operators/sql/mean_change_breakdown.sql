WITH long AS (
  UNPIVOT (
    SELECT institution, year, upper(trim(program, ' ' || chr(9) || chr(13) || chr(10))) AS program_key,
           score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global
    FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL
  ) ON score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global
  INTO NAME metric VALUE score
), program AS (
  SELECT institution, metric, year, program_key, count(*) AS n, avg(score) AS mean FROM long GROUP BY ALL
), whole AS (
  SELECT institution, metric, year, count(*) AS n, avg(score) AS mean FROM long GROUP BY ALL
), pairs AS (
  SELECT b.institution, b.metric, b.year, a.n AS n0, a.mean AS mean0, b.n AS n1, b.mean AS mean1
  FROM whole a JOIN whole b ON a.institution = b.institution AND a.metric = b.metric AND a.year = b.year - 1
), keys AS (
  SELECT DISTINCT w.*, p.program_key
  FROM pairs w JOIN program p ON p.institution = w.institution AND p.metric = w.metric AND p.year IN (w.year, w.year - 1)
), both_years AS (
  SELECT k.*, coalesce(a.n, 0) AS previous_n, coalesce(b.n, 0) AS n, a.mean AS previous_mean, b.mean AS mean
  FROM keys k
  LEFT JOIN program a ON a.institution = k.institution AND a.metric = k.metric AND a.year = k.year - 1
       AND a.program_key IS NOT DISTINCT FROM k.program_key
  LEFT JOIN program b ON b.institution = k.institution AND b.metric = k.metric AND b.year = k.year
       AND b.program_key IS NOT DISTINCT FROM k.program_key
)
SELECT institution, metric, year, program_key, previous_n, n, previous_mean, mean,
       CASE WHEN mean IS NULL OR previous_mean IS NULL THEN 0
            ELSE (previous_n / n0 + n / n1) / 2 * (mean - previous_mean) END AS score_effect,
       (n / n1 - previous_n / n0) * (list_avg([previous_mean, mean]) - (mean0 + mean1) / 2) AS mix_effect
FROM both_years
