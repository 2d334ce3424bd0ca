WITH g AS (
  SELECT year, program, institution, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n
  FROM exam_scores
  WHERE year = (SELECT max(year) FROM exam_scores) AND upper(program) LIKE upper('%PSICOLOG%')
  GROUP BY year, program, institution HAVING count(*) > 20
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST, program ASC NULLS LAST) AS INTEGER) AS position
  FROM g
)
SELECT CAST(year AS INTEGER) AS year, position, program, institution, mean, n,
       '#' || position || ' - ' || institution AS label,
       coalesce(regexp_matches(institution, 'ROBLEDAL', 'i'), false) AS highlighted
FROM r WHERE position <= 25
