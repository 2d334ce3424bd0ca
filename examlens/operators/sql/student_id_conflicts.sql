WITH d AS (
  SELECT student_id, department, program, program_code, municipality, institution,
         score_citizenship, score_writing, score_english, score_reading, score_quantitative, score_global,
         year, count(*) AS copies
  FROM exam_scores WHERE student_id IS NOT NULL GROUP BY ALL
)
SELECT student_id, CAST(sum(copies) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows
FROM d GROUP BY student_id HAVING count(*) >= 2
