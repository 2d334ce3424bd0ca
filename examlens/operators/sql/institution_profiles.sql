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
