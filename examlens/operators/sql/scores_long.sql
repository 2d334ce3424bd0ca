SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_citizenship' AS metric, score_citizenship AS score FROM exam_scores WHERE score_citizenship IS NOT NULL
UNION ALL
SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_writing' AS metric, score_writing AS score FROM exam_scores WHERE score_writing IS NOT NULL
UNION ALL
SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_english' AS metric, score_english AS score FROM exam_scores WHERE score_english IS NOT NULL
UNION ALL
SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_reading' AS metric, score_reading AS score FROM exam_scores WHERE score_reading IS NOT NULL
UNION ALL
SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_quantitative' AS metric, score_quantitative AS score FROM exam_scores WHERE score_quantitative IS NOT NULL
UNION ALL
SELECT student_id, institution, program, department, CAST(year AS INTEGER) AS year, 'score_global' AS metric, score_global AS score FROM exam_scores WHERE score_global IS NOT NULL
