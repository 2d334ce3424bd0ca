WITH ranked_rules AS (SELECT *, row_number() OVER (ORDER BY rule_order) AS rk FROM recode_rules),
s0 AS (SELECT * FROM exam_scores),
s1 AS (SELECT s0.student_id, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s0.department WHEN (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN s0.department ELSE NULL END AS department, s0.program, s0.program_code, s0.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s0.institution WHEN (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN s0.institution ELSE NULL END AS institution, s0.score_citizenship, s0.score_writing, s0.score_english, s0.score_reading, s0.score_quantitative, s0.score_global, s0.year FROM s0 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 1) r ON true),
s2 AS (SELECT s1.student_id, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s1.department WHEN (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN s1.department ELSE NULL END AS department, s1.program, s1.program_code, s1.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s1.institution WHEN (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN s1.institution ELSE NULL END AS institution, s1.score_citizenship, s1.score_writing, s1.score_english, s1.score_reading, s1.score_quantitative, s1.score_global, s1.year FROM s1 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 2) r ON true),
s3 AS (SELECT s2.student_id, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s2.department WHEN (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN s2.department ELSE NULL END AS department, s2.program, s2.program_code, s2.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s2.institution WHEN (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN s2.institution ELSE NULL END AS institution, s2.score_citizenship, s2.score_writing, s2.score_english, s2.score_reading, s2.score_quantitative, s2.score_global, s2.year FROM s2 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 3) r ON true),
s4 AS (SELECT s3.student_id, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s3.department WHEN (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN s3.department ELSE NULL END AS department, s3.program, s3.program_code, s3.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s3.institution WHEN (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN s3.institution ELSE NULL END AS institution, s3.score_citizenship, s3.score_writing, s3.score_english, s3.score_reading, s3.score_quantitative, s3.score_global, s3.year FROM s3 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 4) r ON true)
SELECT student_id, department, program, program_code, municipality, institution, score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global, year FROM s4
