SELECT CAST(year AS INTEGER) AS year, 'student_id' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(student_id) AS BIGINT) AS null_count, CAST(count(DISTINCT student_id) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'department' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(department) AS BIGINT) AS null_count, CAST(count(DISTINCT department) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'program' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(program) AS BIGINT) AS null_count, CAST(count(DISTINCT program) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'program_code' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(program_code) AS BIGINT) AS null_count, CAST(count(DISTINCT program_code) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'municipality' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(municipality) AS BIGINT) AS null_count, CAST(count(DISTINCT municipality) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'institution' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(institution) AS BIGINT) AS null_count, CAST(count(DISTINCT institution) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_citizenship' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_citizenship) AS BIGINT) AS null_count, CAST(count(DISTINCT score_citizenship) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_writing' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_writing) AS BIGINT) AS null_count, CAST(count(DISTINCT score_writing) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_english' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_english) AS BIGINT) AS null_count, CAST(count(DISTINCT score_english) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_reading' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_reading) AS BIGINT) AS null_count, CAST(count(DISTINCT score_reading) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_quantitative' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_quantitative) AS BIGINT) AS null_count, CAST(count(DISTINCT score_quantitative) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'score_global' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(score_global) AS BIGINT) AS null_count, CAST(count(DISTINCT score_global) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
UNION ALL
SELECT CAST(year AS INTEGER) AS year, 'year' AS column_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count(year) AS BIGINT) AS null_count, CAST(count(DISTINCT year) AS BIGINT) AS distinct_values FROM exam_scores GROUP BY year
