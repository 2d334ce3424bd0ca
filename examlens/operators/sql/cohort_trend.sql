WITH prof AS (
WITH counts AS (
  SELECT institution, department, count(*) AS n
  FROM exam_scores WHERE institution IS NOT NULL AND department IS NOT NULL
  GROUP BY ALL
), home AS (
  SELECT institution, department FROM (
    SELECT *, row_number() OVER (PARTITION BY institution ORDER BY n DESC, department ASC) AS rn FROM counts
  ) WHERE rn = 1
), names AS (
  SELECT DISTINCT institution FROM exam_scores WHERE institution IS NOT NULL
), words AS (
  SELECT institution,
         regexp_split_to_array(trim(institution, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '\s+') AS w
  FROM names
), labels AS (
  SELECT institution,
         array_to_string(list_slice(
           CASE WHEN len(list_filter(w, lambda x: upper(x) NOT IN ('CORPORACION','DE','EL','ESCUELA','FUNDACION','INSTITUCION','INSTITUTO','LA','UNIVERSIDAD'))) > 0
                THEN list_filter(w, lambda x: upper(x) NOT IN ('CORPORACION','DE','EL','ESCUELA','FUNDACION','INSTITUCION','INSTITUTO','LA','UNIVERSIDAD'))
                ELSE w END, 1, 3), ' ') AS short_label
  FROM words
)
SELECT n.institution, l.short_label, h.department, r.region
FROM names n
JOIN labels l USING (institution)
LEFT JOIN home h USING (institution)
LEFT JOIN department_regions r
  ON r.department = upper(trim(h.department, ' ' || chr(9) || chr(13) || chr(10)))
), sel AS (
  SELECT (SELECT short_label FROM prof WHERE institution = 'UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS.') AS i_label,
         (SELECT region FROM prof WHERE institution = 'UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS.') AS i_region,
         (SELECT short_label FROM prof WHERE institution = 'CORPORACIÓN L''ESTEL DEL MAR') AS p_label,
         (SELECT region FROM prof WHERE institution = 'CORPORACIÓN L''ESTEL DEL MAR') AS p_region
), tagged AS (
  SELECT 'primary' AS role, (SELECT i_label FROM sel) AS label, year, score_global AS v FROM exam_scores WHERE institution = 'UNIVERSIDAD ROBLEDAL ALTO-PUERTO SALINAS.'
  UNION ALL
  SELECT 'national', 'Nacional', year, score_global FROM exam_scores
  UNION ALL
  SELECT 'region', 'Región ' || (SELECT i_region FROM sel), e.year, e.score_global
  FROM exam_scores e JOIN department_regions r ON e.department = r.department
  WHERE r.region = (SELECT i_region FROM sel) AND (SELECT i_region = p_region FROM sel)
  UNION ALL
  SELECT 'peer', (SELECT p_label FROM sel), year, score_global FROM exam_scores WHERE institution = 'CORPORACIÓN L''ESTEL DEL MAR'
), trend AS (
  SELECT role, label, CAST(year AS INTEGER) AS year, avg(v) AS mean, stddev_samp(v) AS sd, CAST(count(*) AS BIGINT) AS n,
         stddev_samp(v) / sqrt(count(*)) AS se,
         avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_low,
         avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_high
  FROM tagged GROUP BY role, label, year
)
SELECT * FROM trend
