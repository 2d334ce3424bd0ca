SELECT CAST(year AS INTEGER) AS year,
       coalesce(year = (SELECT max(year) FROM exam_scores), false) AS is_latest
FROM (SELECT DISTINCT year FROM exam_scores)
