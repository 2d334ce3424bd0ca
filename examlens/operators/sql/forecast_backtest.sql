WITH yearly AS (
  SELECT institution, year, avg(score_global) AS mean FROM exam_scores
  WHERE institution IS NOT NULL AND year IS NOT NULL AND score_global IS NOT NULL GROUP BY ALL
)
SELECT y.institution, y.year, count(*)::INTEGER AS years_used,
       regr_intercept(e.mean, e.year) + regr_slope(e.mean, e.year) * y.year AS forecast,
       max(CASE WHEN e.year = y.year - 1 THEN e.mean END) AS previous_mean, y.mean AS actual
FROM yearly y JOIN yearly e ON e.institution = y.institution AND e.year < y.year
GROUP BY y.institution, y.year, y.mean
HAVING count(*) >= 3 AND max(e.year) = y.year - 1
