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
)
SELECT request_id, view, CASE WHEN reason IS NULL THEN 'ok' ELSE 'rejected' END AS status, reason FROM checked
