WITH c AS (
  SELECT institution, department, count(*) AS n FROM exam_scores
  WHERE institution IS NOT NULL GROUP BY ALL
), named AS (
  SELECT *, row_number() OVER (PARTITION BY institution ORDER BY n DESC, department ASC) AS rn
  FROM c WHERE department IS NOT NULL
)
SELECT institution,
       (SELECT list_sort(list(department)) FROM named x WHERE x.institution = t.institution) AS departments,
       (SELECT department FROM named x WHERE x.institution = t.institution AND rn = 1) AS home_department,
       CAST(sum(n) AS BIGINT) AS rows
FROM c t
GROUP BY institution
HAVING (SELECT count(*) FROM named x WHERE x.institution = t.institution) >= 2
