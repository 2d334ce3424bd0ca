WITH rows AS (
  SELECT year, CAST(NULL AS VARCHAR) AS scope, program, institution, score_global
  FROM exam_scores WHERE year IS NOT NULL AND program IS NOT NULL
  UNION ALL
  SELECT e.year, s.scope, e.program, e.institution, e.score_global
  FROM exam_scores e JOIN scope_departments s ON e.department = s.department
  WHERE e.year IS NOT NULL AND e.program IS NOT NULL
), g AS (
  SELECT year, scope, program, institution, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n
  FROM rows GROUP BY year, scope, program, institution HAVING count(*) > 20
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, scope ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST, program ASC NULLS LAST) AS INTEGER) AS position
  FROM g
)
SELECT CAST(year AS INTEGER) AS year, scope, position, program, institution, mean, n FROM r WHERE position <= 25
