WITH ranked_rules AS (SELECT *, row_number() OVER (ORDER BY rule_order) AS rk FROM recode_rules),
s0 AS (SELECT institution, municipality, department FROM exam_scores),
s1 AS (SELECT CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s0.institution WHEN (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN s0.institution ELSE NULL END AS institution, s0.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s0.department WHEN (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) THEN s0.department ELSE NULL END AS department FROM s0 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 1) r ON true),
s2 AS (SELECT CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s1.institution WHEN (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN s1.institution ELSE NULL END AS institution, s1.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s1.department WHEN (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) THEN s1.department ELSE NULL END AS department FROM s1 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 2) r ON true),
s3 AS (SELECT CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s2.institution WHEN (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN s2.institution ELSE NULL END AS institution, s2.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s2.department WHEN (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) THEN s2.department ELSE NULL END AS department FROM s2 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 3) r ON true),
s4 AS (SELECT CASE WHEN r.rule_order IS NULL OR r.set_column <> 'institution' THEN s3.institution WHEN (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN s3.institution ELSE NULL END AS institution, s3.municipality, CASE WHEN r.rule_order IS NULL OR r.set_column <> 'department' THEN s3.department WHEN (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN r.set_value WHEN NOT (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) THEN s3.department ELSE NULL END AS department FROM s3 LEFT JOIN (SELECT * FROM ranked_rules WHERE rk = 4) r ON true)
SELECT r.rule_order, CAST(count(*) FILTER (WHERE (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality))) AS BIGINT) AS matched, CAST(count(*) FILTER (WHERE (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) IS NULL) AS BIGINT) AS unknown, CAST(count(*) FILTER (WHERE (s0.institution = r.when_institution AND (r.when_municipality IS NULL OR s0.municipality = r.when_municipality)) IS NULL AND CASE r.set_column WHEN 'institution' THEN s0.institution ELSE s0.department END IS NOT NULL) AS BIGINT) AS erased FROM s0 JOIN (SELECT * FROM ranked_rules WHERE rk = 1) r ON true GROUP BY r.rule_order
UNION ALL
SELECT r.rule_order, CAST(count(*) FILTER (WHERE (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality))) AS BIGINT) AS matched, CAST(count(*) FILTER (WHERE (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) IS NULL) AS BIGINT) AS unknown, CAST(count(*) FILTER (WHERE (s1.institution = r.when_institution AND (r.when_municipality IS NULL OR s1.municipality = r.when_municipality)) IS NULL AND CASE r.set_column WHEN 'institution' THEN s1.institution ELSE s1.department END IS NOT NULL) AS BIGINT) AS erased FROM s1 JOIN (SELECT * FROM ranked_rules WHERE rk = 2) r ON true GROUP BY r.rule_order
UNION ALL
SELECT r.rule_order, CAST(count(*) FILTER (WHERE (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality))) AS BIGINT) AS matched, CAST(count(*) FILTER (WHERE (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) IS NULL) AS BIGINT) AS unknown, CAST(count(*) FILTER (WHERE (s2.institution = r.when_institution AND (r.when_municipality IS NULL OR s2.municipality = r.when_municipality)) IS NULL AND CASE r.set_column WHEN 'institution' THEN s2.institution ELSE s2.department END IS NOT NULL) AS BIGINT) AS erased FROM s2 JOIN (SELECT * FROM ranked_rules WHERE rk = 3) r ON true GROUP BY r.rule_order
UNION ALL
SELECT r.rule_order, CAST(count(*) FILTER (WHERE (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality))) AS BIGINT) AS matched, CAST(count(*) FILTER (WHERE (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) IS NULL) AS BIGINT) AS unknown, CAST(count(*) FILTER (WHERE (s3.institution = r.when_institution AND (r.when_municipality IS NULL OR s3.municipality = r.when_municipality)) IS NULL AND CASE r.set_column WHEN 'institution' THEN s3.institution ELSE s3.department END IS NOT NULL) AS BIGINT) AS erased FROM s3 JOIN (SELECT * FROM ranked_rules WHERE rk = 4) r ON true GROUP BY r.rule_order
