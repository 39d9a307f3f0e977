"""Expected results as SQL (DuckDB dialect): what the jobs return, used to test them.

Each constant is one query over the landing tables registered as views under
their names (``fact_table``, ``dimension_1`` ... ``load_runs``).  They are plain
SQL statements of what each job returns, written independently of the Spark
plans; the test suite runs them with DuckDB and compares results.
"""

# Current rows (latest load per table and hour) of the four star tables, and the
# default hour: the latest hour in which all four tables have landing rows.
_CURRENT = """
cur_fact AS (SELECT * EXCLUDE (loaded_at) FROM fact_table
             QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
cur_d1 AS (SELECT * EXCLUDE (loaded_at) FROM dimension_1
           QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
cur_d2 AS (SELECT * EXCLUDE (loaded_at) FROM dimension_2
           QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
cur_d3 AS (SELECT * EXCLUDE (loaded_at) FROM dimension_3
           QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
hour_h AS (SELECT max(partition_time) AS h FROM (
    SELECT partition_time FROM fact_table INTERSECT SELECT partition_time FROM dimension_1
    INTERSECT SELECT partition_time FROM dimension_2 INTERSECT SELECT partition_time FROM dimension_3))
"""

# The wide table of every hour: fact rows joined to same-hour dimension rows.
_WIDE_ALL = _CURRENT + """,
wide_all AS (
  SELECT f.partition_time, f.* EXCLUDE (partition_time),
    {'id': d1.id, 'code1': d1.code1, 'code2': d1.code2, 'metric_1': d1.metric_1,
     'metric_2': d1.metric_2, 'metric_3': d1.metric_3} AS dim_1,
    {'id': d2.id, 'code1': d2.code1, 'metric_1': d2.metric_1, 'metric_2': d2.metric_2,
     'metric_3': d2.metric_3, 'metric_4': d2.metric_4} AS dim_2,
    {'id': d3.id, 'code1': d3.code1, 'metric_1': d3.metric_1, 'metric_2': d3.metric_2,
     'metric_3': d3.metric_3, 'metric_4': d3.metric_4, 'metric_5': d3.metric_5} AS dim_3
  FROM cur_fact f
  JOIN cur_d1 d1 ON f.id_1 = d1.id AND f.partition_time = d1.partition_time
  JOIN cur_d2 d2 ON f.id_2 = d2.id AND f.partition_time = d2.partition_time
  JOIN cur_d3 d3 ON f.id_3 = d3.id AND f.partition_time = d3.partition_time),
wide_h AS (SELECT * EXCLUDE (partition_time) FROM wide_all WHERE partition_time = (SELECT h FROM hour_h))
"""

_SUMS = ", ".join(f"sum(metric_{i}) AS total_metric_{i}" for i in range(1, 6))

WIDE_TABLE_FLAT_EXPORT_SQL = "WITH " + _WIDE_ALL + """
SELECT * EXCLUDE (dim_1, dim_2, dim_3),
  dim_1.id AS dim_1_id, dim_1.code1 AS dim_1_code1, dim_1.code2 AS dim_1_code2,
  dim_1.metric_1 AS dim_1_metric_1, dim_1.metric_2 AS dim_1_metric_2, dim_1.metric_3 AS dim_1_metric_3,
  dim_2.id AS dim_2_id, dim_2.code1 AS dim_2_code1, dim_2.metric_1 AS dim_2_metric_1,
  dim_2.metric_2 AS dim_2_metric_2, dim_2.metric_3 AS dim_2_metric_3, dim_2.metric_4 AS dim_2_metric_4,
  dim_3.id AS dim_3_id, dim_3.code1 AS dim_3_code1, dim_3.metric_1 AS dim_3_metric_1,
  dim_3.metric_2 AS dim_3_metric_2, dim_3.metric_3 AS dim_3_metric_3, dim_3.metric_4 AS dim_3_metric_4,
  dim_3.metric_5 AS dim_3_metric_5
FROM wide_h
"""

SEMANTIC_CODE_1_TOTALS_SQL = "WITH " + _WIDE_ALL + f"SELECT code1, {_SUMS} FROM wide_h GROUP BY 1"

SEMANTIC_DIM_1_CODE_1_2_TOTALS_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT dim_1.code1 AS dim_1_code1, dim_1.code2 AS dim_1_code2, {_SUMS} FROM wide_h GROUP BY 1, 2"
)

SEMANTIC_DIM_2_CODE_1_TOTALS_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT dim_2.code1 AS dim_2_code1, {_SUMS} FROM wide_h GROUP BY 1"
)

COUNT_BY_CODE_HOUR_SQL = "WITH " + _WIDE_ALL + "SELECT code1, count(*) AS row_count FROM wide_h GROUP BY 1"

TASK_FLOW_STAR_COUNTS_SQL = """
SELECT f.code1, count(*) AS row_count
FROM fact_table f JOIN dimension_1 d1 ON f.id_1 = d1.id JOIN dimension_2 d2 ON f.id_2 = d2.id
GROUP BY 1
"""

TOTALS_HISTORY_BY_HOUR_SQL = "WITH " + _WIDE_ALL + f"SELECT partition_time, code1, {_SUMS} FROM wide_all GROUP BY 1, 2"

DIM_1_CODE_TOTALS_BY_HOUR_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT partition_time, dim_1.code1 AS dim_1_code1, dim_1.code2 AS dim_1_code2, {_SUMS} "
    "FROM wide_all GROUP BY 1, 2, 3"
)

DIM_2_CODE_TOTALS_BY_HOUR_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT partition_time, dim_2.code1 AS dim_2_code1, {_SUMS} FROM wide_all GROUP BY 1, 2"
)

DIM_3_CODE_TOTALS_BY_HOUR_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT partition_time, dim_3.code1 AS dim_3_code1, count(*) AS wide_rows, {_SUMS} FROM wide_all GROUP BY 1, 2"
)

DAILY_CODE_TOTALS_SQL = "WITH " + _WIDE_ALL + (
    f"SELECT strptime(substr(partition_time, 1, 8), '%Y%m%d')::DATE AS calendar_day, code1, "
    f"count(*) AS wide_rows, {_SUMS} FROM wide_all GROUP BY 1, 2"
)

DAY_TYPE_TOTALS_SQL = "WITH " + _WIDE_ALL + f"""
SELECT CASE WHEN isodow(strptime(substr(partition_time, 1, 8), '%Y%m%d')) >= 6 THEN 'weekend' ELSE 'weekday' END
         AS day_type,
       count(DISTINCT partition_time) AS hours, count(*) AS wide_rows, {_SUMS}
FROM wide_all GROUP BY 1
"""

CODE_TOTALS_HOUR_CHANGE_SQL = "WITH " + _WIDE_ALL + """,
hist AS (SELECT partition_time, code1, sum(metric_1) AS total_metric_1 FROM wide_all GROUP BY 1, 2),
hours AS (SELECT partition_time, lag(partition_time) OVER (ORDER BY partition_time) AS prev
          FROM (SELECT DISTINCT partition_time FROM wide_all))
SELECT c.partition_time, c.code1, c.total_metric_1, p.total_metric_1 AS previous_total,
       c.total_metric_1 - p.total_metric_1 AS change
FROM hist c JOIN hours h ON c.partition_time = h.partition_time
LEFT JOIN hist p ON p.partition_time = h.prev AND p.code1 IS NOT DISTINCT FROM c.code1
WHERE h.prev IS NOT NULL
"""

TOTALS_RECONCILIATION_SQL = "WITH " + _WIDE_ALL + f""",
s1 AS (SELECT code1, {_SUMS} FROM wide_h GROUP BY 1),
s2 AS (SELECT dim_1.code1, dim_1.code2, {_SUMS} FROM wide_h GROUP BY 1, 2),
s3 AS (SELECT dim_2.code1, {_SUMS} FROM wide_h GROUP BY 1)
SELECT 'wide_table' AS source, count(*) AS group_count, {", ".join(f"sum(metric_{i}) AS sum_metric_{i}" for i in range(1, 6))} FROM wide_h
UNION ALL SELECT 'code_1_totals', count(*), {", ".join(f"sum(total_metric_{i})" for i in range(1, 6))} FROM s1
UNION ALL SELECT 'dim_1_totals', count(*), {", ".join(f"sum(total_metric_{i})" for i in range(1, 6))} FROM s2
UNION ALL SELECT 'dim_2_totals', count(*), {", ".join(f"sum(total_metric_{i})" for i in range(1, 6))} FROM s3
"""

STAR_JOIN_LOSS_BY_HOUR_SQL = "WITH " + _WIDE_ALL + """,
flags AS (
  SELECT f.partition_time,
    NOT EXISTS (SELECT 1 FROM cur_d1 d WHERE d.id = f.id_1 AND d.partition_time = f.partition_time) AS no1,
    NOT EXISTS (SELECT 1 FROM cur_d2 d WHERE d.id = f.id_2 AND d.partition_time = f.partition_time) AS no2,
    NOT EXISTS (SELECT 1 FROM cur_d3 d WHERE d.id = f.id_3 AND d.partition_time = f.partition_time) AS no3
  FROM cur_fact f),
per_hour AS (
  SELECT partition_time, count(*) AS fact_rows, count(*) FILTER (no1) AS no_dim_1,
    count(*) FILTER (no2) AS no_dim_2, count(*) FILTER (no3) AS no_dim_3,
    count(*) FILTER (NOT no1 AND NOT no2 AND NOT no3) AS kept_rows
  FROM flags GROUP BY 1),
wide_rows AS (SELECT partition_time, count(*) AS wide_rows FROM wide_all GROUP BY 1)
SELECT p.*, coalesce(w.wide_rows, 0) AS wide_rows FROM per_hour p LEFT JOIN wide_rows w USING (partition_time)
"""

UNMATCHED_FACT_KEYS_SQL = "WITH " + _CURRENT + "".join(
    f""",
u{k} AS (SELECT 'dimension_{k}' AS dimension, f.id_{k} AS key_value, count(*) AS fact_rows,
               count(DISTINCT f.partition_time) AS hours,
               f.id_{k} IN (SELECT id FROM cur_d{k}) AS known_elsewhere
        FROM cur_fact f
        WHERE f.id_{k} IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM cur_d{k} d WHERE d.id = f.id_{k} AND d.partition_time = f.partition_time)
        GROUP BY 1, 2)"""
    for k in (1, 2, 3)
) + """
SELECT * FROM u1 UNION ALL SELECT * FROM u2 UNION ALL SELECT * FROM u3
"""

BACKFILL_HOURS_SQL = "WITH " + _CURRENT + """
SELECT 'fact_table' AS table_name, partition_time, count(*) AS row_count, sum(metric_1) AS metric_1_sum FROM cur_fact GROUP BY 1, 2
UNION ALL SELECT 'dimension_1', partition_time, count(*), sum(metric_1) FROM cur_d1 GROUP BY 1, 2
UNION ALL SELECT 'dimension_2', partition_time, count(*), sum(metric_1) FROM cur_d2 GROUP BY 1, 2
UNION ALL SELECT 'dimension_3', partition_time, count(*), sum(metric_1) FROM cur_d3 GROUP BY 1, 2
"""

WAREHOUSE_FACT_TABLE_SQL = "WITH " + _CURRENT + "SELECT * FROM cur_fact"

INGEST_TABLE_HOUR_SQL = "WITH " + _CURRENT + "SELECT * FROM cur_fact WHERE partition_time = (SELECT h FROM hour_h)"

REFRESH_STAR_SQL = "WITH " + _WIDE_ALL + """
SELECT 'fact_table' AS table_name, count(*) AS row_count FROM cur_fact WHERE partition_time = (SELECT h FROM hour_h)
UNION ALL SELECT 'dimension_1', count(*) FROM cur_d1 WHERE partition_time = (SELECT h FROM hour_h)
UNION ALL SELECT 'dimension_2', count(*) FROM cur_d2 WHERE partition_time = (SELECT h FROM hour_h)
UNION ALL SELECT 'dimension_3', count(*) FROM cur_d3 WHERE partition_time = (SELECT h FROM hour_h)
UNION ALL SELECT 'wide_table', count(*) FROM wide_h
UNION ALL SELECT 'semantic_code_1_totals', count(DISTINCT code1) + max(CASE WHEN code1 IS NULL THEN 1 ELSE 0 END) FROM wide_h
UNION ALL SELECT 'semantic_dim_1_code_1_totals', count(*) FROM (SELECT DISTINCT dim_1.code1, dim_1.code2 FROM wide_h)
UNION ALL SELECT 'semantic_dim_2_code_1_2_totals', count(*) FROM (SELECT DISTINCT dim_2.code1 FROM wide_h)
"""

_LOADS = """
loads AS (
  SELECT 'fact_table' AS table_name, partition_time, loaded_at, count(*) AS row_count FROM fact_table GROUP BY ALL
  UNION ALL SELECT 'dimension_1', partition_time, loaded_at, count(*) FROM dimension_1 GROUP BY ALL
  UNION ALL SELECT 'dimension_2', partition_time, loaded_at, count(*) FROM dimension_2 GROUP BY ALL
  UNION ALL SELECT 'dimension_3', partition_time, loaded_at, count(*) FROM dimension_3 GROUP BY ALL)
"""

LANDING_LOAD_INVENTORY_SQL = "WITH " + _LOADS + """
SELECT table_name, partition_time, loaded_at, row_count,
       loaded_at = max(loaded_at) OVER (PARTITION BY table_name, partition_time) AS is_current,
       count(*) OVER (PARTITION BY table_name, partition_time) AS loads
FROM loads
"""

LANDING_EXACT_DUPLICATES_SQL = "WITH " + ",".join(
    f"""
d_{t} AS (SELECT '{t}' AS table_name, partition_time, loaded_at,
                 count(*) FILTER (n > 1) AS duplicated_rows, sum(n) - count(*) AS extra_rows
          FROM (SELECT *, count(*) AS n FROM {t} GROUP BY ALL) GROUP BY 1, 2, 3)"""
    for t in ("fact_table", "dimension_1", "dimension_2", "dimension_3")
) + """
SELECT * FROM (SELECT * FROM d_fact_table UNION ALL SELECT * FROM d_dimension_1
               UNION ALL SELECT * FROM d_dimension_2 UNION ALL SELECT * FROM d_dimension_3)
WHERE duplicated_rows > 0
"""

RELOAD_DIFFERENCES_SQL = """
WITH loads AS (
  SELECT partition_time, loaded_at, count(*) AS n,
         row_number() OVER (PARTITION BY partition_time ORDER BY loaded_at DESC) AS rk
  FROM fact_table GROUP BY 1, 2),
pairs AS (
  SELECT partition_time, max(loaded_at) FILTER (rk = 2) AS old_loaded_at, max(loaded_at) FILTER (rk = 1) AS new_loaded_at,
         sum(n) FILTER (rk = 2) AS old_rows, sum(n) FILTER (rk = 1) AS new_rows
  FROM loads WHERE rk <= 2 GROUP BY 1 HAVING count(*) = 2),
old_r AS (SELECT DISTINCT f.* EXCLUDE (loaded_at) FROM fact_table f JOIN pairs p
          ON f.partition_time = p.partition_time AND f.loaded_at = p.old_loaded_at),
new_r AS (SELECT DISTINCT f.* EXCLUDE (loaded_at) FROM fact_table f JOIN pairs p
          ON f.partition_time = p.partition_time AND f.loaded_at = p.new_loaded_at),
old_ids AS (SELECT DISTINCT partition_time, id FROM old_r),
new_ids AS (SELECT DISTINCT partition_time, id FROM new_r),
diff AS ((SELECT * FROM old_r EXCEPT SELECT * FROM new_r) UNION (SELECT * FROM new_r EXCEPT SELECT * FROM old_r)),
counts AS (
  SELECT p.partition_time,
    (SELECT count(*) FROM old_ids o WHERE o.partition_time = p.partition_time
       AND NOT EXISTS (SELECT 1 FROM new_ids n WHERE n.partition_time = o.partition_time AND n.id = o.id)) AS removed_ids,
    (SELECT count(*) FROM new_ids n WHERE n.partition_time = p.partition_time
       AND NOT EXISTS (SELECT 1 FROM old_ids o WHERE n.partition_time = o.partition_time AND n.id = o.id)) AS added_ids,
    (SELECT count(DISTINCT d.id) FROM diff d WHERE d.partition_time = p.partition_time
       AND EXISTS (SELECT 1 FROM old_ids o WHERE o.partition_time = d.partition_time AND o.id = d.id)
       AND EXISTS (SELECT 1 FROM new_ids n WHERE n.partition_time = d.partition_time AND n.id = d.id)) AS changed_ids
  FROM pairs p)
SELECT p.partition_time, old_loaded_at, new_loaded_at, old_rows, new_rows, removed_ids, added_ids, changed_ids
FROM pairs p JOIN counts USING (partition_time)
"""

HOUR_COMPLETENESS_SQL = "WITH " + _LOADS + """,
stats AS (SELECT table_name, partition_time, count(*) AS loads,
                 arg_max(row_count, loaded_at) AS current_rows FROM loads GROUP BY 1, 2),
span AS (SELECT min(partition_time) AS lo, max(partition_time) AS hi FROM stats),
hours AS (SELECT strftime(ts, '%Y%m%d%H') AS partition_time
          FROM span, generate_series(strptime(lo, '%Y%m%d%H'), strptime(hi, '%Y%m%d%H'), INTERVAL 1 HOUR) t(ts)),
tables AS (SELECT unnest(['fact_table', 'dimension_1', 'dimension_2', 'dimension_3']) AS table_name),
grid AS (
  SELECT t.table_name, h.partition_time, coalesce(s.current_rows, 0) AS current_rows, coalesce(s.loads, 0) AS loads
  FROM tables t CROSS JOIN hours h LEFT JOIN stats s ON s.table_name = t.table_name AND s.partition_time = h.partition_time)
SELECT *, current_rows > 0 AS present, bool_and(current_rows > 0) OVER (PARTITION BY partition_time) AS star_ready
FROM grid
"""

_STAR_COLUMNS = {
    "fact_table": ("cur_fact", ["id", "id_1", "id_2", "id_3", "code1", "code2", "code3"]
                   + [f"metric_{i}" for i in range(1, 7)]),
    "dimension_1": ("cur_d1", ["id", "code1", "code2", "metric_1", "metric_2", "metric_3"]),
    "dimension_2": ("cur_d2", ["id", "code1"] + [f"metric_{i}" for i in range(1, 5)]),
    "dimension_3": ("cur_d3", ["id", "code1"] + [f"metric_{i}" for i in range(1, 6)]),
}


def _long(source: str, columns: list[str], name: str = "column_name") -> str:
    """Rows of ``source`` unpivoted to (partition_time, name, v), NULLs kept, values as text."""
    items = ", ".join(f"{{'{name}': '{c}', 'v': {c}::VARCHAR}}" for c in columns)
    return f"SELECT partition_time, unnest([{items}], recursive := true) FROM {source}"


COLUMN_FIRST_SEEN_SQL = "WITH " + _CURRENT + "," + ",".join(
    f"""
p_{name} AS (
  SELECT '{table}' AS table_name, column_name,
         min(partition_time) FILTER (v IS NOT NULL) AS first_hour,
         max(partition_time) FILTER (v IS NOT NULL) AS last_hour,
         count(*) FILTER (v IS NULL) AS null_rows, count(*) AS row_count
  FROM ({_long(name, cols)})
  GROUP BY 1, 2)"""
    for table, (name, cols) in _STAR_COLUMNS.items()
) + """
SELECT * FROM p_cur_fact UNION ALL SELECT * FROM p_cur_d1 UNION ALL SELECT * FROM p_cur_d2 UNION ALL SELECT * FROM p_cur_d3
"""

_FACT_METRICS_LONG = _CURRENT + """,
long AS (SELECT partition_time, metric, v::DOUBLE AS v FROM (""" + _long(
    "cur_fact", [f"metric_{i}" for i in range(1, 7)], "metric") + """))
"""

COLUMN_PROFILE_BY_HOUR_SQL = "WITH " + _FACT_METRICS_LONG + """
SELECT partition_time, metric,
  count(*) FILTER (v IS NOT NULL AND NOT isnan(v)) AS value_count,
  count(*) FILTER (v IS NULL) AS nulls,
  count(*) FILTER (isnan(v)) AS nans,
  min(v) FILTER (NOT isnan(v)) AS min_value,
  max(v) FILTER (NOT isnan(v)) AS max_value,
  sum(v) FILTER (NOT isnan(v)) AS sum_value
FROM long GROUP BY 1, 2
"""

METRIC_RANGE_VIOLATIONS_SQL = "WITH " + _FACT_METRICS_LONG + """
SELECT partition_time, metric,
  count(*) FILTER (v < 1) AS below,
  count(*) FILTER (v > 100 AND NOT isnan(v)) AS above,
  count(*) FILTER (isnan(v)) AS nans
FROM long GROUP BY 1, 2 HAVING below + above + nans > 0
"""

DUPLICATE_DIMENSION_IDS_SQL = "WITH " + _CURRENT + "," + ",".join(
    f"""
r_{name} AS (SELECT '{table}' AS table_name, partition_time, id, sum(n) AS row_count, count(*) AS versions
             FROM (SELECT *, count(*) AS n FROM {name} GROUP BY ALL) GROUP BY 1, 2, 3 HAVING sum(n) >= 2)"""
    for name, table in (("cur_d1", "dimension_1"), ("cur_d2", "dimension_2"), ("cur_d3", "dimension_3"))
) + """
SELECT *, versions > 1 AS conflicting FROM (
  SELECT * FROM r_cur_d1 UNION ALL SELECT * FROM r_cur_d2 UNION ALL SELECT * FROM r_cur_d3)
"""

LATEST_DIMENSION_SNAPSHOT_SQL = "WITH " + _CURRENT + """
SELECT DISTINCT id, code1, code2, metric_1, metric_2, metric_3, last_hour
FROM (SELECT *, max(partition_time) OVER (PARTITION BY id) AS last_hour FROM cur_d1)
WHERE partition_time = last_hour
"""

DIMENSION_VALIDITY_HISTORY_SQL = "WITH " + _CURRENT + """,
pairs AS (SELECT DISTINCT id, partition_time, code1, code2 FROM cur_d1),
single AS (SELECT * FROM pairs QUALIFY count(*) OVER (PARTITION BY id, partition_time) = 1),
ordered AS (SELECT *, lag(code1) OVER w AS p1, lag(code2) OVER w AS p2,
                   row_number() OVER w AS rn
            FROM single WINDOW w AS (PARTITION BY id ORDER BY partition_time)),
marked AS (SELECT *, sum(CASE WHEN rn = 1 OR p1 IS DISTINCT FROM code1 OR p2 IS DISTINCT FROM code2
                              THEN 1 ELSE 0 END) OVER (PARTITION BY id ORDER BY partition_time) AS version
           FROM ordered)
SELECT id, code1, code2, min(partition_time) AS valid_from, max(partition_time) AS valid_to, count(*) AS hours
FROM marked GROUP BY id, code1, code2, version
"""

DIMENSION_HOURLY_CHANGES_SQL = "WITH " + _CURRENT + "," + ",".join(
    f"""
s_{name} AS (SELECT partition_time, id, list_sort(list(DISTINCT {codes})) AS codes FROM {name} GROUP BY 1, 2),
h_{name} AS (SELECT partition_time, lag(partition_time) OVER (ORDER BY partition_time) AS prev
             FROM (SELECT DISTINCT partition_time FROM {name})),
x_{name} AS (SELECT h.partition_time, c.id, c.codes FROM h_{name} h JOIN s_{name} c USING (partition_time) WHERE h.prev IS NOT NULL),
y_{name} AS (SELECT h.partition_time, p.id, p.codes FROM h_{name} h JOIN s_{name} p ON p.partition_time = h.prev),
c_{name} AS (SELECT '{table}' AS table_name, coalesce(x.partition_time, y.partition_time) AS partition_time,
                    count(x.id) AS ids,
                    count(*) FILTER (x.id IS NOT NULL AND y.id IS NULL) AS added,
                    count(*) FILTER (x.id IS NULL AND y.id IS NOT NULL) AS removed,
                    count(*) FILTER (x.id IS NOT NULL AND y.id IS NOT NULL AND x.codes::VARCHAR <> y.codes::VARCHAR) AS changed
             FROM x_{name} x FULL JOIN y_{name} y ON x.partition_time = y.partition_time AND x.id = y.id
             GROUP BY 1, 2)"""
    for name, table, codes in (
        ("cur_d1", "dimension_1", "{'c1': code1, 'c2': code2}"),
        ("cur_d2", "dimension_2", "{'c1': code1}"),
        ("cur_d3", "dimension_3", "{'c1': code1}"),
    )
) + """
SELECT * FROM c_cur_d1 UNION ALL SELECT * FROM c_cur_d2 UNION ALL SELECT * FROM c_cur_d3
"""

DIMENSION_SNAPSHOT_GAPS_SQL = "WITH " + _CURRENT + "," + ",".join(
    f"""
g_{name} AS (
  SELECT '{table}' AS table_name, id, min(partition_time) AS first_hour, max(partition_time) AS last_hour,
         count(DISTINCT partition_time) AS hours_present
  FROM {name} GROUP BY 1, 2),
m_{name} AS (
  SELECT g.*, (SELECT count(DISTINCT partition_time) FROM {name} c
               WHERE c.partition_time BETWEEN g.first_hour AND g.last_hour) - hours_present AS hours_missing
  FROM g_{name} g)"""
    for name, table in (("cur_d1", "dimension_1"), ("cur_d2", "dimension_2"), ("cur_d3", "dimension_3"))
) + """
SELECT * FROM (SELECT * FROM m_cur_d1 UNION ALL SELECT * FROM m_cur_d2 UNION ALL SELECT * FROM m_cur_d3)
WHERE hours_missing > 0
"""

LOAD_FRESHNESS_SQL = """
SELECT table_name, partition_time,
  max(end_date) FILTER (state = 'success' AND end_date IS NOT NULL) AS last_success_end,
  floor((epoch_us(max(end_date) FILTER (state = 'success' AND end_date IS NOT NULL))
         - epoch_us(min(logical_date)) - 3600000000) / 1000000)::BIGINT AS delay_seconds,
  count(*) FILTER (state = 'success' AND end_date IS NOT NULL) AS successes,
  count(*) FILTER (state <> 'success') AS failed_runs
FROM load_runs GROUP BY 1, 2 HAVING successes > 0
"""

RESTART_FAILED_LOADS_SQL = """
SELECT table_name, partition_time, state AS last_state, attempts, run_id AS last_run_id
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, partition_time) AS attempts FROM load_runs
      QUALIFY row_number() OVER (PARTITION BY table_name, partition_time ORDER BY start_date DESC, run_id DESC) = 1)
WHERE state <> 'success'
"""

RUN_STATE_SUMMARY_SQL = """
WITH pairs AS (
  SELECT table_name, partition_time, count(*) AS runs, count(*) FILTER (state = 'success') AS success,
         count(*) FILTER (state = 'failed') AS failed, count(*) FILTER (state = 'running') AS running,
         count(*) FILTER (try_number > 1) AS retries
  FROM load_runs GROUP BY 1, 2)
SELECT table_name, sum(runs)::BIGINT AS runs, sum(success)::BIGINT AS success, sum(failed)::BIGINT AS failed,
       sum(running)::BIGINT AS running, sum(retries)::BIGINT AS retries, count(*) AS hours,
       count(*) FILTER (success >= 2) AS reloaded_hours, count(*) FILTER (success = 0) AS hours_without_success
FROM pairs GROUP BY 1
"""

RUN_LANDING_RECONCILIATION_SQL = "WITH " + _LOADS + """,
l AS (SELECT table_name, partition_time, count(*) AS landing_loads, max(loaded_at) AS current_loaded_at FROM loads GROUP BY 1, 2),
r AS (SELECT table_name, partition_time, max(end_date) FILTER (state = 'success') AS last_success_end,
             count(*) FILTER (state = 'success') AS successes FROM load_runs GROUP BY 1, 2)
SELECT coalesce(l.table_name, r.table_name) AS table_name, coalesce(l.partition_time, r.partition_time) AS partition_time,
       coalesce(l.landing_loads, 0) AS landing_loads, l.current_loaded_at, r.last_success_end,
       CASE WHEN coalesce(r.successes, 0) > 0 AND l.landing_loads IS NULL THEN 'no_landing'
            WHEN l.landing_loads IS NOT NULL AND coalesce(r.successes, 0) = 0 THEN 'no_success'
            WHEN l.landing_loads IS NULL AND coalesce(r.successes, 0) = 0 THEN 'neither'
            ELSE 'ok' END AS status
FROM l FULL JOIN r ON l.table_name = r.table_name AND l.partition_time = r.partition_time
"""

HOUR_KEY_SQL = """
SELECT run_id,
  strftime(timezone('UTC', logical_date), '%Y%m%d%H') AS logical_key,
  strftime(timezone('UTC', start_date), '%Y%m%d%H') AS start_key,
  date_trunc('hour', timezone('UTC', start_date)) AS start_hour,
  strftime(timezone('UTC', logical_date), '%Y%m%d%H') = partition_time AS key_matches
FROM load_runs
"""

DAY_ACTIVITY_LABELS_SQL = """
SELECT r.run_id,
  CASE WHEN isodow(timezone('UTC', r.logical_date)) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
  lower(dayname(timezone('UTC', r.start_date))) AS start_day,
  CASE WHEN d.day_name IS NULL THEN NULL
       ELSE (CASE WHEN d.is_weekday THEN 'weekday_activities.' ELSE 'weekend_activities.' END)
            || replace(d.activity, ' ', '_') END AS activity_label
FROM load_runs r LEFT JOIN day_activities d
  ON lower(trim(d.day_name)) = lower(dayname(timezone('UTC', r.start_date)))
"""

PAYLOAD_REDELIVERIES_SQL = """
SELECT payload_id, count(*) AS copies, min(received_at) AS first_received, max(received_at) AS last_received,
       count(DISTINCT (received_at, source, payload)) = 1
         AND (count(DISTINCT payload) = 1 OR bool_and(payload IS NULL)) AS identical
FROM order_payloads GROUP BY 1 HAVING count(*) >= 2
"""

KEY_SKEW_PROFILE_SQL = "WITH " + _CURRENT + "," + ",".join(
    f"""
k_{c} AS (SELECT '{c}' AS column_name, sum(n)::BIGINT AS row_count, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS nulls,
                 count(*) FILTER (v IS NOT NULL) AS distinct_values, max(n) FILTER (v IS NOT NULL) AS top_rows
          FROM (SELECT {c}::VARCHAR AS v, count(*) AS n FROM cur_fact GROUP BY 1))"""
    for c in ("id_1", "id_2", "id_3", "code1")
) + """
SELECT *, top_rows / row_count AS top_share FROM (
  SELECT * FROM k_id_1 UNION ALL SELECT * FROM k_id_2 UNION ALL SELECT * FROM k_id_3 UNION ALL SELECT * FROM k_code1)
"""

CODE_VARIANTS_SQL = "WITH " + _CURRENT + r""",
counted AS (SELECT code1, count(*) AS row_count, lower(regexp_replace(code1, '^\s+|\s+$', '', 'g')) AS folded
            FROM cur_fact WHERE code1 IS NOT NULL GROUP BY 1)
SELECT folded, code1, row_count, variants FROM (
  SELECT *, count(*) OVER (PARTITION BY folded) AS variants FROM counted) WHERE variants >= 2
"""

TOP_CODES_EXACT_SQL = "WITH " + _CURRENT + """
SELECT code1, count(*) AS approx_rows FROM cur_fact WHERE code1 IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
"""

QUERY_TO_TABLE_SQL = """
SELECT state, count(*) AS runs, count(DISTINCT partition_time) AS hours, max(end_date) AS last_end
FROM load_runs WHERE table_name = 'fact_table' GROUP BY state
"""

WIDE_TABLE_ALL_HOURS_SQL = "WITH " + _WIDE_ALL + "SELECT * FROM wide_all"

WIDE_TABLE_INCREMENTAL_SQL = WIDE_TABLE_ALL_HOURS_SQL

BUILD_WIDE_TABLE_SQL = "WITH " + _WIDE_ALL + "SELECT * FROM wide_h"

DIMENSION_HISTORY_INCREMENTAL_SQL = DIMENSION_VALIDITY_HISTORY_SQL

STREAM_LANDING_TO_WAREHOUSE_SQL = BACKFILL_HOURS_SQL

STREAM_HOURLY_FACT_TOTALS_SQL = "WITH " + _CURRENT + f"""
SELECT partition_time, code1, count(*) AS row_count, {_SUMS} FROM cur_fact GROUP BY 1, 2
"""

STREAM_WIDE_TABLE_HOURS_SQL = WIDE_TABLE_ALL_HOURS_SQL

DIMENSION_TOTALS_CUBE_SQL = "WITH " + _WIDE_ALL + f"""
SELECT CAST(strptime(partition_time[1:8], '%Y%m%d') AS DATE) AS calendar_day,
  grouping(dim_1.code1) = 0 AS by_dim_1, grouping(dim_2.code1) = 0 AS by_dim_2, grouping(dim_3.code1) = 0 AS by_dim_3,
  dim_1.code1 AS dim_1_code1, dim_2.code1 AS dim_2_code1, dim_3.code1 AS dim_3_code1, count(*) AS wide_rows, {_SUMS}
FROM wide_all GROUP BY calendar_day, CUBE (dim_1.code1, dim_2.code1, dim_3.code1)
"""

_CHURN = r"""
SELECT 'dimension_{k}' AS table_name, CAST(strptime(partition_time[1:8], '%Y%m%d') AS DATE) AS calendar_day, id,
  count(*) AS changes, arg_min(b1, partition_time) AS code1_before, arg_min(b2, partition_time) AS code2_before,
  arg_max(c1, partition_time) AS code1_after, arg_max(c2, partition_time) AS code2_after
FROM (
  SELECT *, lag(c1) OVER w AS b1, lag(c2) OVER w AS b2 FROM (
    SELECT id, partition_time, min(c1) AS c1, min(c2) AS c2 FROM (
      SELECT id, partition_time, regexp_replace(code1, '^\s+|\s+$', '', 'g') AS c1,
        regexp_replace({code2}, '^\s+|\s+$', '', 'g') AS c2 FROM cur_d{k})
    GROUP BY id, partition_time
    HAVING count(*) = count(c1) AND count(*) = count(c2) AND min(c1) = max(c1) AND min(c2) = max(c2))
  WINDOW w AS (PARTITION BY id ORDER BY partition_time))
WHERE b1 <> c1 OR b2 <> c2 GROUP BY ALL
"""
DIMENSION_CODE_CHURN_BY_DAY_SQL = "WITH " + _CURRENT + " UNION ALL ".join([
    _CHURN.format(k=1, code2="code2"),
    *[f"SELECT * REPLACE (CAST(NULL AS VARCHAR) AS code2_before, CAST(NULL AS VARCHAR) AS code2_after) "
      f"FROM ({_CHURN.format(k=k, code2="''")})" for k in (2, 3)],
])


def _joined(order: str) -> str:
    """Wide rows of every hour from each table's load with the ``order`` (min or max) load time."""
    loads = [f"(SELECT * FROM {t} QUALIFY loaded_at = {order}(loaded_at) OVER (PARTITION BY partition_time))"
             for t in ("fact_table", "dimension_1", "dimension_2", "dimension_3")]
    joins = " ".join(f"JOIN {loads[k]} d{k} ON f.id_{k} = d{k}.id AND f.partition_time = d{k}.partition_time" for k in (1, 2, 3))
    return f"SELECT f.* FROM {loads[0]} f {joins}"


SUMMARY_RESTATEMENTS_SQL = "WITH both_versions AS (" + " UNION ALL ".join(
    f"SELECT '{v}' AS version, * FROM ({_joined(order)})" for v, order in (("first", "min"), ("current", "max"))
) + """), reloaded AS (""" + " UNION ".join(
    f"SELECT partition_time FROM {t} GROUP BY 1 HAVING count(DISTINCT loaded_at) > 1"
    for t in ("fact_table", "dimension_1", "dimension_2", "dimension_3")
) + ") SELECT partition_time, code1, " + ", ".join(
    [f"count(*) FILTER (version = '{v}') AS {v}_rows" for v in ("first", "current")]
    + [f"sum(metric_{i}) FILTER (version = '{v}') AS {v}_total_metric_{i}" for v in ("first", "current") for i in range(1, 6)]
) + " FROM both_versions WHERE partition_time IN (FROM reloaded) GROUP BY 1, 2"

_SOURCE_HOURS = ", ".join(
    f"""h{k} AS (SELECT f.partition_time AS h, f.id_{k} AS id, max(d.partition_time) AS source_hour
FROM (SELECT DISTINCT partition_time, id_{k} FROM cur_fact) f
JOIN cur_d{k} d ON d.id = f.id_{k} AND d.partition_time <= f.partition_time GROUP BY 1, 2)"""
    for k in (1, 2, 3)
)
WIDE_TABLE_CARRIED_FORWARD_SQL = f"WITH {_CURRENT}, {_SOURCE_HOURS}" + """
SELECT f.partition_time, f.* EXCLUDE (partition_time),
  {'id': d1.id, 'code1': d1.code1, 'code2': d1.code2, 'metric_1': d1.metric_1,
   'metric_2': d1.metric_2, 'metric_3': d1.metric_3} AS dim_1,
  {'id': d2.id, 'code1': d2.code1, 'metric_1': d2.metric_1, 'metric_2': d2.metric_2,
   'metric_3': d2.metric_3, 'metric_4': d2.metric_4} AS dim_2,
  {'id': d3.id, 'code1': d3.code1, 'metric_1': d3.metric_1, 'metric_2': d3.metric_2,
   'metric_3': d3.metric_3, 'metric_4': d3.metric_4, 'metric_5': d3.metric_5} AS dim_3,
  h1.source_hour AS dim_1_hour, h2.source_hour AS dim_2_hour, h3.source_hour AS dim_3_hour
FROM cur_fact f
""" + " ".join(
    f"JOIN h{k} ON h{k}.h = f.partition_time AND h{k}.id = f.id_{k} "
    f"JOIN cur_d{k} d{k} ON d{k}.id = f.id_{k} AND d{k}.partition_time = h{k}.source_hour"
    for k in (1, 2, 3)
)
