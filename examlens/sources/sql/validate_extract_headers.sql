WITH per_file AS (
  SELECT file_name, CAST(count(*) FILTER (WHERE line_no > 0) AS BIGINT) AS data_lines,
         max(line) FILTER (WHERE line_no = 0) AS header_line
  FROM extract_lines GROUP BY file_name
), h AS (
  SELECT file_name, data_lines,
         coalesce(string_split(regexp_replace(regexp_replace(header_line, '\r$', ''), '^' || chr(65279), ''), ';'), []::VARCHAR[]) AS header
  FROM per_file
), v AS (
  SELECT file_name, suffix(file_name, '.txt') AS selected,
         TRY_CAST(nullif(regexp_extract(file_name, '[0-9]{4}'), '') AS INTEGER) AS year,
         list_filter(['estu_consecutivo', 'estu_inst_departamento', 'estu_prgm_academico', 'estu_snies_prgmacademico', 'estu_prgm_municipio', 'inst_nombre_institucion', 'mod_competen_ciudada_punt', 'mod_comuni_escrita_punt', 'mod_ingles_punt', 'mod_lectura_critica_punt', 'mod_razona_cuantitat_punt', 'punt_global'], lambda c: list_contains(header, c)) AS found,
         list_filter(['estu_consecutivo', 'estu_inst_departamento', 'estu_prgm_academico', 'estu_snies_prgmacademico', 'estu_prgm_municipio', 'inst_nombre_institucion', 'mod_competen_ciudada_punt', 'mod_comuni_escrita_punt', 'mod_ingles_punt', 'mod_lectura_critica_punt', 'mod_razona_cuantitat_punt', 'punt_global'], lambda c: NOT list_contains(header, c)) AS missing,
         list_filter(header, lambda c: NOT list_contains(['estu_consecutivo', 'estu_inst_departamento', 'estu_prgm_academico', 'estu_snies_prgmacademico', 'estu_prgm_municipio', 'inst_nombre_institucion', 'mod_competen_ciudada_punt', 'mod_comuni_escrita_punt', 'mod_ingles_punt', 'mod_lectura_critica_punt', 'mod_razona_cuantitat_punt', 'punt_global'], c)) AS extra,
         data_lines
  FROM h
)
SELECT file_name, selected, year, found, missing, extra, data_lines,
       CASE WHEN NOT selected THEN 'ignored' WHEN len(found) = 0 THEN 'no_wanted_columns'
            WHEN len(missing) > 0 THEN 'partial' ELSE 'complete' END AS status
FROM v
