WITH txt AS (SELECT * FROM extract_lines WHERE suffix(file_name, '.txt')),
h AS (
  SELECT file_name, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS header_text
  FROM txt WHERE line_no = 0
),
s AS (
  SELECT DISTINCT t.file_name, h.header_text, regexp_replace(t.line, '\r$', '') AS text
  FROM txt t JOIN h USING (file_name)
  WHERE t.line_no > 0 AND regexp_replace(t.line, '\r$', '') <> ''
),
sizes AS (SELECT file_name, CAST(count(*) AS BIGINT) AS n FROM s GROUP BY file_name)
SELECT a.file_name AS file_a, b.file_name AS file_b, CAST(count(*) AS BIGINT) AS shared,
       (SELECT n FROM sizes WHERE file_name = a.file_name) AS lines_a,
       (SELECT n FROM sizes WHERE file_name = b.file_name) AS lines_b
FROM s a JOIN s b ON a.header_text = b.header_text AND a.text = b.text AND a.file_name < b.file_name
GROUP BY a.file_name, b.file_name
