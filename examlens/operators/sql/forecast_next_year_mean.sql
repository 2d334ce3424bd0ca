WITH y AS (
  SELECT institution, year, avg(score_global) AS mean
  FROM exam_scores WHERE institution IS NOT NULL AND year IS NOT NULL
  GROUP BY ALL HAVING avg(score_global) IS NOT NULL
), f AS (
  SELECT institution, CAST(count(*) AS INTEGER) AS years_used,
         regr_slope(mean, CAST(year AS DOUBLE)) AS slope, regr_intercept(mean, CAST(year AS DOUBLE)) AS intercept,
         CAST(max(year) + 1 AS INTEGER) AS forecast_year
  FROM y GROUP BY institution HAVING count(*) >= 3
)
SELECT *, intercept + slope * forecast_year AS forecast FROM f
