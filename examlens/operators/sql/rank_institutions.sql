WITH y AS (SELECT max(year) AS y FROM exam_scores),
g AS (
  SELECT year, institution, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n
  FROM exam_scores WHERE year = (SELECT y FROM y)
  GROUP BY year, institution HAVING count(*) > 30
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST) AS INTEGER) AS position,
         coalesce(regexp_matches(institution, 'ROBLEDAL', 'i'), false) AS highlighted
  FROM g
)
SELECT CAST(year AS INTEGER) AS year, position, institution, mean, n,
       '#' || position || ' - ' || institution AS label, highlighted
FROM r WHERE position <= 12 OR highlighted
