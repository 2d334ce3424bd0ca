WITH names AS (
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
SELECT short_label, list_sort(list(institution)) AS institutions, CAST(count(*) AS INTEGER) AS institution_count
FROM labels GROUP BY short_label HAVING count(*) >= 2
