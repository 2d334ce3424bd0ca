WITH reqs AS (
  SELECT DISTINCT ON (request_id) * FROM dashboard_requests ORDER BY request_id
), insts AS (
  SELECT DISTINCT institution FROM exam_scores WHERE institution IS NOT NULL
), yrs AS (
  SELECT DISTINCT year FROM exam_scores WHERE year IS NOT NULL
), scope_names AS (
  SELECT DISTINCT scope FROM scope_departments
), checked AS (
  SELECT r.*,
    CASE
      WHEN r.view IS NULL OR r.view NOT IN ('trend', 'programs', 'institution_ranking', 'program_ranking') THEN 'bad_view'
      WHEN r.metric IS NULL OR r.metric NOT IN ('score_citizenship', 'score_writing', 'score_english', 'score_reading', 'score_quantitative', 'score_global') THEN 'bad_metric'
      WHEN r.view IN ('trend', 'programs') AND (r.institution IS NULL OR r.institution NOT IN (SELECT institution FROM insts)) THEN 'unknown_institution'
      WHEN r.view IN ('trend', 'programs') AND r.peer IS NOT NULL AND r.peer NOT IN (SELECT institution FROM insts) THEN 'unknown_peer'
      WHEN r.view IN ('institution_ranking', 'program_ranking') AND r.year IS NOT NULL AND r.year NOT IN (SELECT year FROM yrs) THEN 'no_data_year'
      WHEN r.view = 'program_ranking' AND r.scope IS NOT NULL AND r.scope NOT IN (SELECT scope FROM scope_names) THEN 'unknown_scope'
      WHEN r.view IN ('institution_ranking', 'program_ranking') AND r.highlight IS NOT NULL
           AND TRY(regexp_matches('', '(?i)' || r.highlight)) IS NULL THEN 'bad_highlight'
    END AS reason
  FROM reqs r
), long AS (
  SELECT institution, department, program, year, 'score_citizenship' AS metric, score_citizenship AS v FROM exam_scores
  UNION ALL
  SELECT institution, department, program, year, 'score_writing' AS metric, score_writing AS v FROM exam_scores
  UNION ALL
  SELECT institution, department, program, year, 'score_english' AS metric, score_english AS v FROM exam_scores
  UNION ALL
  SELECT institution, department, program, year, 'score_reading' AS metric, score_reading AS v FROM exam_scores
  UNION ALL
  SELECT institution, department, program, year, 'score_quantitative' AS metric, score_quantitative AS v FROM exam_scores
  UNION ALL
  SELECT institution, department, program, year, 'score_global' AS metric, score_global AS v FROM exam_scores
),
ok AS (SELECT * FROM checked WHERE reason IS NULL AND view = 'program_ranking'),
rows AS (
  SELECT o.request_id, l.year, l.program, l.institution, l.v
  FROM ok o JOIN long l ON l.metric = o.metric AND l.year = coalesce(o.year, (SELECT max(year) FROM exam_scores))
  WHERE upper(l.program) LIKE upper('%' || coalesce(o.search, '') || '%')
    AND (o.scope IS NULL OR l.department IN (SELECT s.department FROM scope_departments s WHERE s.scope = o.scope))
),
g AS (
  SELECT request_id, year, program, institution, round(avg(v), 0) AS mean, CAST(count(*) AS BIGINT) AS n
  FROM rows GROUP BY request_id, year, program, institution HAVING count(*) > 20
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY mean DESC NULLS LAST, institution ASC NULLS LAST, program ASC NULLS LAST) AS INTEGER) AS position
  FROM g
)
SELECT r.request_id, CAST(r.year AS INTEGER) AS year, r.position, r.program, r.institution, r.mean, r.n,
       '#' || r.position || ' - ' || r.institution AS label, coalesce(regexp_matches(r.institution, '(?i)' || o.highlight), false) AS highlighted
FROM r JOIN ok o USING (request_id) WHERE r.position <= 25
