"""Profiles over any span of hours from small stored hourly summaries.

Each hour's facts are read once and leave one row: exact counts, a sketch of the
distinct codes and a sketch of the metric's distribution.  Sketches of several
hours merge into that of the span, so a code seen in many hours counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.functions.calendar import hour_key, parse_hour_key
from hourstar.plans.common import StarLoads
from hourstar.plans.jobs import Space, open_space
from hourstar.sources.landing import FACT, HOUR, LOADED_AT
from hourstar.sources.warehouse import load_partitions, table_exists

CODE_SKETCH = 14  # 2 ** 14 registers: standard error below 1 %
RANK_SKETCH = 800  # rank error below 0.5 %


def hour_profiles(rows: DataFrame) -> DataFrame:
    """One summary per hour and load of fact rows."""
    number = F.when(~F.isnan("metric_1"), F.col("metric_1"))
    return rows.groupBy(HOUR, F.unix_micros(LOADED_AT).alias("load_time")).agg(
        F.count(F.lit(1)).alias("row_count"), F.count(number).alias("metric_1_values"),
        F.hll_sketch_agg("code3", CODE_SKETCH).alias("code3_sketch"), F.kll_sketch_agg_double(number, RANK_SKETCH).alias("metric_1_sketch"))


def refresh_hour_profiles(spark: SparkSession, root: str, space: Space) -> str:
    """Store the summaries of hours that are new or were loaded again; returns the table."""
    table = space.table("hour_profiles")
    star = StarLoads(spark, root, (FACT,))
    current = star.loads.groupBy(HOUR).agg(F.unix_micros(F.max(LOADED_AT)).alias("load_time"))
    if table_exists(spark, table):
        current = current.join(spark.table(table).select(HOUR, "load_time"), [HOUR, "load_time"], "left_anti")
    hours = sorted(r[HOUR] for r in current.select(HOUR).collect())
    if hours:
        load_partitions(spark, hour_profiles(star.current(FACT, hours=hours)), table, rebalance=True)
    return table


def rolling_day_profile(spark: SparkSession, root: str, space: Space | None = None, span: int = 24) -> DataFrame:
    """Rows, distinct ``code3`` values and quantiles of ``metric_1`` over the ``span`` hours up to each hour.

    With the ``space`` of an earlier run only hours loaded since then are read from the facts.
    """
    space = space or open_space(spark, "rolling")
    stored = spark.table(refresh_hour_profiles(spark, root, space))
    ahead = F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("hours_on")
    later = stored.select("*", ahead).withColumn("until", hour_key(parse_hour_key(F.col(HOUR)) + F.make_dt_interval(hours=F.col("hours_on"))))
    spans = later.drop(HOUR).join(stored.select(F.col(HOUR).alias("until")), "until", "left_semi").groupBy("until").agg(
        F.sum("row_count").alias("row_count"), F.sum("metric_1_values").alias("metric_1_values"),
        F.hll_sketch_estimate(F.hll_union_agg("code3_sketch")).alias("approx_distinct_code3"), F.kll_merge_agg_double("metric_1_sketch").alias("ranks"))
    quantiles = [F.when(F.col("metric_1_values") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(q))).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
    return spans.select(F.col("until").alias(HOUR), "row_count", "metric_1_values", "approx_distinct_code3", *quantiles)
