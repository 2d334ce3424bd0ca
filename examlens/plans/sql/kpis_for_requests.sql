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
ok AS (SELECT * FROM checked WHERE reason IS NULL AND view = 'trend'),
prof AS (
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
),
sel AS (
  SELECT o.request_id, o.metric, o.institution AS i, o.peer AS p,
         pi.short_label AS i_label, pi.region AS i_region, pp.short_label AS p_label, pp.region AS p_region
  FROM ok o LEFT JOIN prof pi ON pi.institution = o.institution LEFT JOIN prof pp ON pp.institution = o.peer
),
tagged AS (
  SELECT s.request_id, 'primary' AS role, s.i_label AS label, l.year, l.v
  FROM sel s JOIN long l ON l.institution = s.i AND l.metric = s.metric
  UNION ALL
  SELECT s.request_id, 'national', 'Nacional', l.year, l.v
  FROM sel s JOIN long l ON l.metric = s.metric
  UNION ALL
  SELECT s.request_id, 'region', 'Región ' || s.i_region, l.year, l.v
  FROM sel s JOIN department_regions d ON d.region = s.i_region JOIN long l ON l.department = d.department AND l.metric = s.metric
  WHERE s.i_region IS NOT NULL AND (s.p IS NULL OR coalesce(s.p_region = s.i_region, false))
  UNION ALL
  SELECT s.request_id, 'peer', s.p_label, l.year, l.v
  FROM sel s JOIN long l ON l.institution = s.p AND l.metric = s.metric WHERE s.p IS NOT NULL
),
trend AS (
  SELECT request_id, role, label, CAST(year AS INTEGER) AS year, avg(v) AS mean, stddev_samp(v) AS sd, CAST(count(*) AS BIGINT) AS n,
         stddev_samp(v) / sqrt(count(*)) AS se,
         avg(v) - 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_low,
         avg(v) + 1.96 * stddev_samp(v) / sqrt(count(*)) AS ci_high
  FROM tagged GROUP BY request_id, role, label, year
),
kpi AS (
  SELECT request_id,
         CASE WHEN count(mean) = count(*) THEN round_even(avg(mean), 0) END AS mean_score,
         CAST(sum(n) AS BIGINT) AS students,
         CASE WHEN count(ci_high - ci_low) = count(*) THEN round_even(avg(ci_high - ci_low), 0) END AS ci_width
  FROM trend WHERE role = 'primary' GROUP BY request_id
),
env AS (
  SELECT request_id, min(ci_low) AS lo, max(ci_high) AS hi FROM trend GROUP BY request_id
)
SELECT s.request_id, k.mean_score, k.students, k.ci_width,
       CAST(least(120, coalesce(floor(e.lo), 120)) AS BIGINT) AS low,
       CAST(greatest(180, coalesce(ceil(e.hi), 180)) AS BIGINT) AS high
FROM sel s LEFT JOIN kpi k USING (request_id) LEFT JOIN env e USING (request_id)
