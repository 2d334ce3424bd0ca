WITH g AS (
  SELECT year, institution, round(avg(score_global), 0) AS mean
  FROM exam_scores WHERE year IS NOT NULL GROUP BY year, institution HAVING count(*) > 30
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST) AS INTEGER) AS position,
         CAST(count(*) OVER (PARTITION BY year) AS INTEGER) AS ranked
  FROM g
)
SELECT a.institution, CAST(a.year AS INTEGER) AS year, a.position, a.ranked,
       b.position AS previous_position, CAST(b.position - a.position AS INTEGER) AS change
FROM r a LEFT JOIN r b ON b.institution = a.institution AND b.year = a.year - 1
WHERE a.institution IS NOT NULL
