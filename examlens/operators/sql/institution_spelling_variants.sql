WITH c AS (
  SELECT institution, count(*) AS n FROM exam_scores WHERE institution IS NOT NULL GROUP BY institution
)
SELECT upper(regexp_replace(trim(institution, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+', ' ', 'g')) AS spelling_key,
       list_sort(list(institution)) AS variants, CAST(sum(n) AS BIGINT) AS rows
FROM c GROUP BY 1 HAVING count(*) >= 2
