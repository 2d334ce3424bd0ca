SELECT institution,
       CAST(row_number() OVER (ORDER BY institution ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DISTINCT institution FROM exam_scores)
