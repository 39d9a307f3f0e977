"""Lasting shifts in the mix of codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourstar.plans.star import totals_history_by_hour
from hourstar.session import stored
from hourstar.sources.landing import HOUR

TIE = 1e-9  # of the squared deviations from the overall mean


def share_shifts(history: DataFrame, least_hours: int = 24) -> DataFrame:
    """For each ``code1``, the hour that best splits its share of the hourly total into two levels.

    ``history`` holds ``total_metric_1`` per hour and code.  Hours without a positive,
    finite total are left out; a code without a row has share 0.  The split with the
    least squared deviations from the means before and after wins, the earliest among ties.
    Codes with a constant share, or with fewer than ``least_hours`` on either side, give no row.
    """
    history = stored(history.select(HOUR, "code1", "total_metric_1"), "code-history")
    hours = history.groupBy(HOUR).agg(F.sum("total_metric_1").alias("total")).where("total > 0 AND total < double('infinity')")
    # One row per hour.
    hours = stored(hours.withColumn("t", F.row_number().over(Window.orderBy(HOUR))), "numbered-hours")
    n = hours.count()
    shares = history.join(hours, HOUR).select(F.col("code1").alias("of"), F.col("t").alias("at"), (F.coalesce("total_metric_1", F.lit(0.0)) / F.col("total")).alias("share"))
    every = shares.select(F.col("of").alias("code1")).distinct().select("code1", F.explode(F.sequence(F.lit(1), F.lit(max(n, 1)))).alias("t"))
    series = every.join(shares, F.col("code1").eqNullSafe(F.col("of")) & (F.col("t") == F.col("at")), "left").select("code1", "t", F.coalesce("share", F.lit(0.0)).alias("share"))
    whole = Window.partitionBy("code1")
    before = whole.orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    centred = series.select("*", F.avg("share").over(whole).alias("mean"), (F.max("share").over(whole) > F.min("share").over(whole)).alias("varies")).where("varies")
    apart = F.col("share") - F.col("mean")
    sums = centred.select("code1", "t", "mean", F.sum(apart).over(before).alias("above"), F.sum(apart * apart).over(whole).alias("spread"))
    left, right = F.col("t") - 1, F.lit(n + 1) - F.col("t")
    # The deviations above the mean before a split are missing after it.
    splits = sums.where((left >= least_hours) & (right >= least_hours)).select(
        "*", (F.col("spread") - F.col("above") * F.col("above") * (1 / left + 1 / right)).alias("rest"))
    best = splits.select("*", F.min("rest").over(whole).alias("least")).where(F.col("rest") <= F.col("least") + TIE * F.col("spread"))
    found = best.groupBy("code1").agg(F.min_by(F.struct("t", "mean", "above"), "t").alias("s")).select("code1", "s.*")
    return found.join(hours.select("t", HOUR), "t").select(
        "code1", F.col(HOUR).alias("shift_hour"), (F.col("mean") + F.col("above") / left).alias("share_before"), (F.col("mean") - F.col("above") / right).alias("share_after"))


def code_share_shifts(spark: SparkSession, root: str) -> DataFrame:
    """The hour from which each fact code's share of ``metric_1`` changed most for good."""
    return share_shifts(totals_history_by_hour(spark, root))
