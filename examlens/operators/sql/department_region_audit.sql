WITH d AS (SELECT department, count(*) AS rows FROM exam_scores GROUP BY department)
SELECT d.department, CAST(d.rows AS BIGINT) AS rows, r.region,
       coalesce(raw.department IS NOT NULL, false) AS in_region_cohort
FROM d
LEFT JOIN department_regions r ON r.department = upper(trim(d.department, ' ' || chr(9) || chr(13) || chr(10)))
LEFT JOIN department_regions raw ON raw.department = d.department
