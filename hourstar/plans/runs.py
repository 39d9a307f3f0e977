"""Run-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.functions.calendar import day_name, day_type, hour_key, parse_hour_key, utc_date
from hourstar.operators import runs
from hourstar.plans.audit import landing_loads
from hourstar.operators.labels import with_activity_label
from hourstar.session import new_space
from hourstar.sources.landing import HOUR, read_table
from hourstar.sources.warehouse import query_to_table


def _runs(spark, root):
    return read_table(spark, root, "load_runs")


def load_freshness(spark: SparkSession, root: str) -> DataFrame:
    """How long after each hour closed its current data became available."""
    return runs.freshness(_runs(spark, root))


def run_state_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per table: how its load runs ended."""
    return runs.outcome_summary(_runs(spark, root))


def run_landing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Run log against landing loads per table and hour."""
    return runs.reconcile(_runs(spark, root), landing_loads(spark, root))


def hour_key_report(spark: SparkSession, root: str) -> DataFrame:
    """Hour keys of each run's logical and start times, and the start hour parsed back."""
    r = _runs(spark, root)
    return r.select(
        "run_id",
        hour_key(F.col("logical_date")).alias("logical_key"),
        hour_key(F.col("start_date")).alias("start_key"),
        parse_hour_key(hour_key(F.col("start_date"))).alias("start_hour"),
        (hour_key(F.col("logical_date")) == F.col(HOUR)).alias("key_matches"),
    )


def day_activity_labels(spark: SparkSession, root: str) -> DataFrame:
    """Weekend or weekday by execution day, and the activity label of the start day."""
    r = _runs(spark, root)
    labelled = r.select(
        "run_id",
        day_type(utc_date(F.col("logical_date"))).alias("day_type"),
        day_name(utc_date(F.col("start_date"))).alias("start_day"),
    )
    days = read_table(spark, root, "day_activities")
    return with_activity_label(labelled, F.col("start_day"), days).select(
        "run_id", "day_type", "start_day", "activity_label"
    )


# Runs per end state of one table, from the run log file; ``:table`` is bound as
# a named parameter and the file path is spliced in as a quoted identifier.
RUNS_BY_STATE_SQL = """
SELECT state, count(*) AS runs, count(DISTINCT partition_time) AS hours, max(end_date) AS last_end
FROM parquet.`{path}`
WHERE table_name = :table
GROUP BY state
"""


def runs_by_state_table(spark: SparkSession, root: str, table: str = "fact_table") -> DataFrame:
    """Parameterised SQL to a table: runs per end state of ``table``, replacing the result table."""
    database, _ = new_space(spark, "query_to_table")
    path = f"{root.rstrip('/')}/load_runs.parquet".replace("`", "``")
    return query_to_table(
        spark, f"{database}.runs_by_state", sql=RUNS_BY_STATE_SQL.format(path=path), params={"table": table}
    )
