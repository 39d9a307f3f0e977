"""What the facts say about every member of the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.plans.common import StarLoads
from hourstar.sources.landing import DIMENSIONS, FACT, HOUR

MEMBER = ["dimension", "id"]


def dimension_member_activity(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, active hours, ``metric_1`` total and most frequent ``code1`` of every dimension member.

    Members are all ids of the dimensions and all keys of the facts; ``known`` says
    whether the dimension has the id in any hour.  Facts are reduced to one row per
    member and hour, and per member and code, before they are brought together.
    """
    star = StarLoads(spark, root)
    keys = F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(f"id_{k}").alias("id")) for k, d in enumerate(DIMENSIONS, start=1)]))
    facts = star.current(FACT).select(HOUR, "code1", "metric_1", keys.alias("member")).select(HOUR, "code1", "metric_1", "member.*").where("id IS NOT NULL")
    activity = facts.groupBy(*MEMBER, HOUR).agg(F.count(F.lit(1)).alias("n"), F.sum("metric_1").alias("total")).groupBy(*MEMBER).agg(
        F.sum("n").alias("fact_rows"), F.count(F.lit(1)).alias("active_hours"), F.min(HOUR).alias("first_active"), F.max(HOUR).alias("last_active"), F.sum("total").alias("total_metric_1"))
    # Most rows first, then the least code.
    codes = facts.where("code1 IS NOT NULL").groupBy(*MEMBER, "code1").agg(F.count(F.lit(1)).alias("n")).groupBy(*MEMBER).agg(
        F.min_by("code1", F.struct(-F.col("n"), "code1")).alias("top_code1"))
    known = None
    for d in DIMENSIONS:
        ids = star.current(d).select(F.lit(d).alias("dimension"), "id").distinct()
        known = ids if known is None else known.union(ids)
    return known.withColumn("known", F.lit(True)).join(activity, MEMBER, "full").join(codes, MEMBER, "left").select(
        *MEMBER, F.coalesce("known", F.lit(False)).alias("known"), *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("fact_rows", "active_hours")],
        "first_active", "last_active", "total_metric_1", "top_code1")
