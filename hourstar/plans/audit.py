"""Landing audits: loads, copies, reloads, completeness, schema growth and metric checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.functions.calendar import MICROS_PER_HOUR, hour_key, parse_hour_key
from hourstar.operators import audit
from hourstar.plans.common import StarLoads, current, landing
from hourstar.session import new_space
from hourstar.sources.landing import FACT, HOUR, STAR_TABLES, data_columns, load_keys
from hourstar.sources.warehouse import replace_table

FACT_METRICS = tuple(f"metric_{i}" for i in range(1, 7))


def _per_table(spark, root, tables, build) -> DataFrame:
    parts = [build(t).select(F.lit(t).alias("table_name"), "*") for t in tables]
    return reduce(DataFrame.unionByName, parts)


def landing_load_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows per table, hour and load, with whether the load is current."""
    return _per_table(spark, root, STAR_TABLES, lambda t: audit.load_inventory(landing(spark, root, t)))


def landing_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Loads holding exact copies of rows, per table and hour."""
    return _per_table(spark, root, STAR_TABLES, lambda t: audit.exact_duplicates(landing(spark, root, t)))


def reload_differences(spark: SparkSession, root: str) -> DataFrame:
    """Fact hours loaded more than once: ids the latest load removed, added and changed."""
    return audit.reload_differences(landing(spark, root, FACT))


def hour_completeness(spark: SparkSession, root: str) -> DataFrame:
    """For every star table and every hour of the covered span, the current load's size.

    The span is generated from the smallest to the largest hour of all tables, so
    hours with no load at all show up with zero rows.
    """
    stats = _per_table(
        spark, root, STAR_TABLES,
        lambda t: audit.load_inventory(landing(spark, root, t))
        .where(F.col("is_current"))
        .select(HOUR, F.col("row_count").alias("current_rows"), "loads"),
    )
    bounds = stats.agg(F.min(HOUR).alias("lo"), F.max(HOUR).alias("hi"))
    spine = bounds.select(
        F.explode(F.array(*[F.lit(t) for t in STAR_TABLES])).alias("table_name"),
        F.sequence(
            F.unix_micros(parse_hour_key(F.col("lo"))),
            F.unix_micros(parse_hour_key(F.col("hi"))),
            F.lit(MICROS_PER_HOUR),
        ).alias("micros"),
    ).select("table_name", F.explode("micros").alias("us"))
    spine = spine.select("table_name", hour_key(F.timestamp_micros("us")).alias(HOUR))
    filled = spine.join(stats, ["table_name", HOUR], "left").select(
        "table_name",
        HOUR,
        F.coalesce("current_rows", F.lit(0)).alias("current_rows"),
        F.coalesce("loads", F.lit(0)).alias("loads"),
    ).withColumn("present", F.col("current_rows") > 0)
    ready = filled.groupBy(HOUR).agg(F.min(F.col("present").cast("int")).alias("ready"))
    return filled.join(ready, HOUR).select(
        "table_name", HOUR, "current_rows", "loads", "present", (F.col("ready") == 1).alias("star_ready")
    )


def column_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """Per column of each star table: first and last hour with a value, and NULL rows."""
    loads = StarLoads(spark, root)

    def one(t):
        cur = loads.current(t)
        return audit.column_presence(cur, data_columns(cur))
    return _per_table(spark, root, STAR_TABLES, one)


def column_profile_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Hourly profile of each fact metric over current rows."""
    return audit.metric_profile(current(spark, root, FACT), FACT_METRICS)


def metric_range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and metric, current fact values below 1, above 100, or NaN.

    The violating rows are kept in a quarantine table with their hour and the
    list of violations; the counts are taken from that table.
    """
    flagged = audit.range_flags(current(spark, root, FACT), FACT_METRICS)
    database, _ = new_space(spark, "range_quarantine")
    replace_table(flagged, f"{database}.metric_quarantine")
    return audit.range_violation_counts(spark.table(f"{database}.metric_quarantine"))


def landing_loads(spark: SparkSession, root: str) -> DataFrame:
    """One row per load of every star table: ``table_name, partition_time, loaded_at``."""
    return _per_table(spark, root, STAR_TABLES, lambda t: load_keys(landing(spark, root, t)).drop("row_count"))
