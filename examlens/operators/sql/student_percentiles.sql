SELECT student_id, institution, program, year, score_global,
  CASE WHEN score_citizenship IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_citizenship NULLS LAST) - 1) / count(score_citizenship) OVER (PARTITION BY year) END AS pct_citizenship,
  CASE WHEN score_writing IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_writing NULLS LAST) - 1) / count(score_writing) OVER (PARTITION BY year) END AS pct_writing,
  CASE WHEN score_english IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_english NULLS LAST) - 1) / count(score_english) OVER (PARTITION BY year) END AS pct_english,
  CASE WHEN score_reading IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_reading NULLS LAST) - 1) / count(score_reading) OVER (PARTITION BY year) END AS pct_reading,
  CASE WHEN score_quantitative IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_quantitative NULLS LAST) - 1) / count(score_quantitative) OVER (PARTITION BY year) END AS pct_quantitative,
  CASE WHEN score_global IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year ORDER BY score_global NULLS LAST) - 1) / count(score_global) OVER (PARTITION BY year) END AS pct_global,
  CASE WHEN program IS NOT NULL AND score_global IS NOT NULL THEN 100 * (rank() OVER (PARTITION BY year, program_key ORDER BY score_global NULLS LAST) - 1) / count(score_global) OVER (PARTITION BY year, program_key) END AS program_pct_global
FROM (SELECT *, upper(trim(program, ' ' || chr(9) || chr(13) || chr(10))) AS program_key FROM exam_scores WHERE year IS NOT NULL)
