SELECT institution, 'score_citizenship' AS metric, CAST(year AS INTEGER) AS year, avg(score_citizenship) AS mean, stddev_samp(score_citizenship) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_citizenship) / sqrt(count(*)) AS se, avg(score_citizenship) - 1.96 * stddev_samp(score_citizenship) / sqrt(count(*)) AS ci_low, avg(score_citizenship) + 1.96 * stddev_samp(score_citizenship) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
UNION ALL
SELECT institution, 'score_writing' AS metric, CAST(year AS INTEGER) AS year, avg(score_writing) AS mean, stddev_samp(score_writing) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_writing) / sqrt(count(*)) AS se, avg(score_writing) - 1.96 * stddev_samp(score_writing) / sqrt(count(*)) AS ci_low, avg(score_writing) + 1.96 * stddev_samp(score_writing) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
UNION ALL
SELECT institution, 'score_english' AS metric, CAST(year AS INTEGER) AS year, avg(score_english) AS mean, stddev_samp(score_english) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_english) / sqrt(count(*)) AS se, avg(score_english) - 1.96 * stddev_samp(score_english) / sqrt(count(*)) AS ci_low, avg(score_english) + 1.96 * stddev_samp(score_english) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
UNION ALL
SELECT institution, 'score_reading' AS metric, CAST(year AS INTEGER) AS year, avg(score_reading) AS mean, stddev_samp(score_reading) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_reading) / sqrt(count(*)) AS se, avg(score_reading) - 1.96 * stddev_samp(score_reading) / sqrt(count(*)) AS ci_low, avg(score_reading) + 1.96 * stddev_samp(score_reading) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
UNION ALL
SELECT institution, 'score_quantitative' AS metric, CAST(year AS INTEGER) AS year, avg(score_quantitative) AS mean, stddev_samp(score_quantitative) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_quantitative) / sqrt(count(*)) AS se, avg(score_quantitative) - 1.96 * stddev_samp(score_quantitative) / sqrt(count(*)) AS ci_low, avg(score_quantitative) + 1.96 * stddev_samp(score_quantitative) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
UNION ALL
SELECT institution, 'score_global' AS metric, CAST(year AS INTEGER) AS year, avg(score_global) AS mean, stddev_samp(score_global) AS sd, CAST(count(*) AS BIGINT) AS n, stddev_samp(score_global) / sqrt(count(*)) AS se, avg(score_global) - 1.96 * stddev_samp(score_global) / sqrt(count(*)) AS ci_low, avg(score_global) + 1.96 * stddev_samp(score_global) / sqrt(count(*)) AS ci_high FROM exam_scores  GROUP BY ALL
