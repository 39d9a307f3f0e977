-- Activity of every dimension member (DuckDB dialect), for comparison with the job.
WITH f AS (FROM fact_table QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
keys AS (
  SELECT 'dimension_1' AS dimension, id_1 AS id, partition_time, code1, metric_1 FROM f
  UNION ALL SELECT 'dimension_2', id_2, partition_time, code1, metric_1 FROM f
  UNION ALL SELECT 'dimension_3', id_3, partition_time, code1, metric_1 FROM f),
members AS (
  SELECT DISTINCT 'dimension_1' AS dimension, id FROM (FROM dimension_1 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time))
  UNION SELECT 'dimension_2', id FROM (FROM dimension_2 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time))
  UNION SELECT 'dimension_3', id FROM (FROM dimension_3 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time))),
top AS (
  SELECT dimension, id, code1 FROM keys WHERE id IS NOT NULL AND code1 IS NOT NULL GROUP BY dimension, id, code1
  QUALIFY row_number() OVER (PARTITION BY dimension, id ORDER BY count(*) DESC, code1) = 1)
SELECT dimension, id, bool_or(known), count(partition_time), count(DISTINCT partition_time), min(partition_time), max(partition_time), sum(metric_1), any_value(top.code1)
FROM (
  SELECT dimension, id, false AS known, partition_time, metric_1 FROM keys WHERE id IS NOT NULL
  UNION ALL SELECT dimension, id, true, NULL, NULL FROM members)
LEFT JOIN top USING (dimension, id) GROUP BY dimension, id
