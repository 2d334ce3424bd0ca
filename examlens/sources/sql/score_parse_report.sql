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
), cells AS (
SELECT file_name, 'score_citizenship' AS column_name, (CASE WHEN coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_competen_ciudada_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
UNION ALL
SELECT file_name, 'score_writing' AS column_name, (CASE WHEN coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_comuni_escrita_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
UNION ALL
SELECT file_name, 'score_english' AS column_name, (CASE WHEN coalesce(list_position(header, 'mod_ingles_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'mod_ingles_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'mod_ingles_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'mod_ingles_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'mod_ingles_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_ingles_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
UNION ALL
SELECT file_name, 'score_reading' AS column_name, (CASE WHEN coalesce(list_position(header, 'mod_lectura_critica_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'mod_lectura_critica_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'mod_lectura_critica_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'mod_lectura_critica_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'mod_lectura_critica_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_lectura_critica_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
UNION ALL
SELECT file_name, 'score_quantitative' AS column_name, (CASE WHEN coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'mod_razona_cuantitat_punt'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
UNION ALL
SELECT file_name, 'score_global' AS column_name, (CASE WHEN coalesce(list_position(header, 'punt_global'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'punt_global'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'punt_global'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'punt_global'), 0)] END) END) AS raw_value FROM parsed
  WHERE text <> '' AND (CASE WHEN coalesce(list_position(header, 'punt_global'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'punt_global'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'punt_global'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'punt_global'), 0)] END) END) IS NOT NULL AND (CASE WHEN coalesce(list_position(header, 'punt_global'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'punt_global'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'punt_global'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'punt_global'), 0)] END) END) NOT IN ('', 'NA')
    AND NOT (regexp_full_match(trim((CASE WHEN coalesce(list_position(header, 'punt_global'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'punt_global'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'punt_global'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'punt_global'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') AND coalesce(isfinite(TRY_CAST(trim((CASE WHEN coalesce(list_position(header, 'punt_global'), 0) > 0 THEN (CASE WHEN contains(fields[coalesce(list_position(header, 'punt_global'), 0)], '"') THEN replace(regexp_replace(fields[coalesce(list_position(header, 'punt_global'), 0)], '"((?:[^"]|"")*)(?:"|$)', '\1', 'g'), '""', '"') ELSE fields[coalesce(list_position(header, 'punt_global'), 0)] END) END), ' ' || chr(9) || chr(13) || chr(10)) AS DOUBLE)), false))
)
SELECT file_name, column_name, raw_value, CAST(count(*) AS BIGINT) AS occurrences FROM cells GROUP BY ALL
