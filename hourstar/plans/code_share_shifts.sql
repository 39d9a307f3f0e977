-- Every possible split of every code's shares, the best one kept (DuckDB dialect), for comparison with the job.
WITH wide AS (
  SELECT f.partition_time, f.code1, f.metric_1
  FROM (FROM fact_table QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) f
  JOIN (FROM dimension_1 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d1
    ON f.id_1 = d1.id AND f.partition_time = d1.partition_time
  JOIN (FROM dimension_2 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d2
    ON f.id_2 = d2.id AND f.partition_time = d2.partition_time
  JOIN (FROM dimension_3 QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)) d3
    ON f.id_3 = d3.id AND f.partition_time = d3.partition_time
), history AS (
  SELECT partition_time, code1, sum(metric_1) AS total FROM wide GROUP BY ALL
), hours AS (
  SELECT partition_time, sum(total) AS total, row_number() OVER (ORDER BY partition_time) AS t
  FROM history GROUP BY 1 HAVING sum(total) > 0 AND isfinite(sum(total))
), series AS (
  SELECT c.code1, h.t, h.partition_time, coalesce(x.total, 0) / h.total AS share
  FROM (SELECT DISTINCT code1 FROM history SEMI JOIN hours USING (partition_time)) c CROSS JOIN hours h
  LEFT JOIN history x ON x.partition_time = h.partition_time AND x.code1 IS NOT DISTINCT FROM c.code1
), splits AS (
  SELECT a.code1, s.partition_time AS shift_hour, avg(share) FILTER (a.t < s.t) AS share_before, avg(share) FILTER (a.t >= s.t) AS share_after,
    var_pop(share) FILTER (a.t < s.t) * (s.t - 1) + var_pop(share) FILTER (a.t >= s.t) * count(*) FILTER (a.t >= s.t) AS rest,
    var_pop(share) * count(*) AS spread, min(share) < max(share) AS varies
  FROM series a CROSS JOIN hours s
  WHERE s.t > 24 AND s.t + 23 <= (SELECT count(*) FROM hours)
  GROUP BY a.code1, s.partition_time, s.t
)
SELECT code1, shift_hour, share_before, share_after
FROM (FROM splits WHERE varies QUALIFY rest <= min(rest) OVER (PARTITION BY code1) + 1e-9 * spread)
QUALIFY row_number() OVER (PARTITION BY code1 ORDER BY shift_hour) = 1
