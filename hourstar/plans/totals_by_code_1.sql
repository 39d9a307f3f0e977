SELECT code1,
  sum(metric_1) AS total_metric_1,
  sum(metric_2) AS total_metric_2,
  sum(metric_3) AS total_metric_3,
  sum(metric_4) AS total_metric_4,
  sum(metric_5) AS total_metric_5
FROM IDENTIFIER(:wide_table)
GROUP BY code1
