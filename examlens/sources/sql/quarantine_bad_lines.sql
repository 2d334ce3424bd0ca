WITH headers AS (
  SELECT file_name,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ';') AS header,
         TRY_CAST(nullif(regexp_extract(file_name, '[0-9]{4}'), '') AS INTEGER) AS year,
         suffix(file_name, '.txt') AS selected
  FROM extract_lines WHERE line_no = 0
), loaded AS (
  SELECT * FROM headers
  WHERE selected AND len(list_filter(header, lambda x: list_contains(['estu_consecutivo', 'estu_inst_departamento', 'estu_prgm_academico', 'estu_snies_prgmacademico', 'estu_prgm_municipio', 'inst_nombre_institucion', 'mod_competen_ciudada_punt', 'mod_comuni_escrita_punt', 'mod_ingles_punt', 'mod_lectura_critica_punt', 'mod_razona_cuantitat_punt', 'punt_global'], x))) > 0
), body AS (
  SELECT l.file_name, l.line_no, l.line, regexp_replace(l.line, '\r$', '') AS text
  FROM extract_lines l WHERE l.line_no > 0
), parsed AS (
  SELECT b.file_name, b.line_no, b.line, b.text, h.header, h.year,
         CASE WHEN b.text = '' THEN []::VARCHAR[] ELSE regexp_extract_all(';' || b.text, ';((?:"(?:[^"]|"")*(?:"|$)|[^;"])*)', 1) END AS fields
  FROM body b JOIN loaded h USING (file_name)
)
SELECT file_name, line_no, line, CAST(len(fields) AS INTEGER) AS fields, CAST(len(header) AS INTEGER) AS expected_fields,
       CASE WHEN text = '' THEN 'empty' WHEN len(fields) < len(header) THEN 'too_few_fields' ELSE 'too_many_fields' END AS reason
FROM parsed WHERE text = '' OR len(fields) <> len(header)
