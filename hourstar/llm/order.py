"""Places of rows in one order over all tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourstar.llm.common import stored

_TASK_BITS = 33  # monotonically increasing ids hold the task above these bits


def in_order(df: DataFrame, keys: Sequence[Column], label: str) -> DataFrame:
    """``df`` with ``place``: how many of its rows come before each by ``keys``; equal rows come in any order.

    Tasks hold neighbouring ranges of the order, so no task sorts more than its
    range.  ``keys`` are short values, since a sample of them goes to the driver.
    """
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), label)
    task = F.shiftright("at", _TASK_BITS)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(task.alias("task")).agg(F.count("*").alias("n")).select("task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # One row per task of the sort.
    return rows.join(F.broadcast(starts), task == F.col("task")).withColumn(
        "place", F.col("start") + F.col("at") - F.shiftleft("task", _TASK_BITS)).drop("task", "start", "at")


def in_group_order(df: DataFrame, group: str, keys: Sequence[Column], label: str) -> DataFrame:
    """``df`` with ``place`` and ``size``: how many rows of its ``group`` come before each row by ``keys``, and how many it has.

    A large group lies in several tasks.  ``stretch`` names the part of it in one
    task; the stretches of a group follow each other.  Null is a group of its own.
    """
    keys = [F.col(group).asc_nulls_first(), *keys]
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()), label)
    rows = rows.withColumn("stretch", F.shiftright("at", _TASK_BITS))
    whole = Window.partitionBy("of")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored(
        rows.groupBy(F.col(group).alias("of"), F.col("stretch").alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("of", "part", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"), F.sum("n").over(whole).alias("size")),
        f"{label}-parts",
    )
    same = (F.col("stretch") == F.col("part")) & F.col(group).eqNullSafe(F.col("of"))
    return rows.join(parts, same).withColumn("place", F.col("start") + F.col("at") - F.col("first")).drop("of", "part", "first", "start", "at")
