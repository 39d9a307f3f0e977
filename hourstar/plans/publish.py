"""Publishing complete hours only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.operators.runs import SUCCESS
from hourstar.operators.summaries import totals
from hourstar.plans.common import StarLoads, landing, wide_for_hours
from hourstar.plans.jobs import Space, open_space
from hourstar.plans.star import CODE_1_KEYS, DIM_1_KEYS, DIM_2_KEYS
from hourstar.sources.landing import HOUR, STAR_TABLES
from hourstar.sources.warehouse import load_partitions

SUMMARIES = {
    "semantic_code_1_totals": CODE_1_KEYS,
    "semantic_dim_1_code_1_totals": DIM_1_KEYS,
    "semantic_dim_2_code_1_2_totals": DIM_2_KEYS,
}


def waiting_hours(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """``partition_time, waiting_for``: the star tables whose latest run for the hour did not succeed, or that have none."""
    runs = runs.where(F.col("table_name").isin(list(STAR_TABLES)))
    latest = runs.groupBy("table_name", HOUR).agg(F.max_by("state", F.struct("start_date", "run_id")).alias("state"))
    hours = latest.unionByName(loads.select("table_name", HOUR, F.lit(None).cast("string").alias("state")))
    done = hours.groupBy(HOUR).agg(F.collect_set(F.when(F.col("state") == SUCCESS, F.col("table_name"))).alias("done"))
    return done.select(HOUR, F.array_except(F.array(*[F.lit(t) for t in STAR_TABLES]), "done").alias("waiting_for"))


def ready_hours_publish(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Publish the wide table and its three summaries for every hour whose four ingests succeeded last.

    Published hours are replaced in the tables of ``space``; held hours stay as they were.
    Returns per hour whether it is published, what it waits for, its wide rows and their ``metric_1`` total.
    """
    space = space or open_space(spark, "publish")
    star = StarLoads(spark, root)
    # One row per hour.
    status = waiting_hours(landing(spark, root, "load_runs"), star.loads).collect()
    ready = sorted(r[HOUR] for r in status if not r["waiting_for"])
    load_partitions(spark, wide_for_hours(star, ready, by_hour=True), space.table("wide_table_hours"), hours=ready, keep_layout=True)
    wide = spark.table(space.table("wide_table_hours")).where(F.col(HOUR).isin(ready))
    for name, keys in SUMMARIES.items():
        load_partitions(spark, totals(wide, [HOUR, *keys]), space.table(name), rebalance=True, hours=ready)
    report = spark.createDataFrame(
        [(r[HOUR], not r["waiting_for"], ",".join(r["waiting_for"]) or None) for r in status], f"{HOUR} string, published boolean, waiting_for string")
    counts = wide.groupBy(HOUR).agg(F.count(F.lit(1)).alias("wide_rows"), F.sum("metric_1").alias("total_metric_1"))
    return report.join(counts, HOUR, "left").select(
        HOUR, "published", "waiting_for", F.coalesce("wide_rows", F.lit(0).cast("bigint")).alias("wide_rows"), "total_metric_1")
