-- The three summaries over the wide rows of all hours together (DuckDB dialect), for comparison with the incremental job.
WITH wide AS (
  SELECT f.*, d1.code1 AS d1_code1, d1.code2 AS d1_code2, d2.code1 AS d2_code1
  FROM (FROM fact_table QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) f
  JOIN (FROM dimension_1 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d1
    ON f.id_1 = d1.id AND f.partition_time = d1.partition_time
  JOIN (FROM dimension_2 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d2
    ON f.id_2 = d2.id AND f.partition_time = d2.partition_time
  JOIN (FROM dimension_3 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d3
    ON f.id_3 = d3.id AND f.partition_time = d3.partition_time
), keyed AS (
  SELECT 'semantic_code_1_totals' AS summary, code1 AS key_1, NULL AS key_2, * FROM wide
  UNION ALL SELECT 'semantic_dim_1_code_1_totals', d1_code1, d1_code2, * FROM wide
  UNION ALL SELECT 'semantic_dim_2_code_1_2_totals', d2_code1, NULL, * FROM wide
)
SELECT summary, key_1, key_2, count(*) AS wide_rows, sum(metric_1) AS total_metric_1, sum(metric_2) AS total_metric_2,
  sum(metric_3) AS total_metric_3, sum(metric_4) AS total_metric_4, sum(metric_5) AS total_metric_5
FROM keyed GROUP BY ALL
