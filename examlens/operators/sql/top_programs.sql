WITH g AS (
  SELECT program, round(avg(score_global), 0) AS mean, CAST(count(*) AS BIGINT) AS n
  FROM exam_scores WHERE institution = 'UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS.'
  GROUP BY program HAVING count(*) > 10
), r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY mean DESC NULLS LAST, program ASC NULLS LAST) AS INTEGER) AS position FROM g
)
SELECT 'UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS.' AS institution, position, program,
       array_to_string(list_transform(string_split(lower(program), ''), lambda c, i: CASE WHEN i = 1 OR NOT regexp_matches(string_split(lower(program), '')[i - 1], '^\pL$') THEN upper(c) ELSE c END), '') AS title,
       mean, n
FROM r WHERE position <= 10
