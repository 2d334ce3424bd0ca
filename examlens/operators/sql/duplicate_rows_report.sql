SELECT student_id, department, program, program_code, municipality, institution,
       score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global,
       CAST(year AS INTEGER) AS year, CAST(count(*) AS BIGINT) AS copies
FROM exam_scores GROUP BY ALL HAVING count(*) >= 2
