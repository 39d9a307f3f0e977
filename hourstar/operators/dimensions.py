"""Dimension snapshot analysis: repeated ids, latest rows, code versions, churn and gaps.

Dimensions are hourly full snapshots.  Work is keyed by ``id``; windows are
partitioned by ``id`` (bounded by the number of hours an id appears in), and
hour-level lists are small key tables joined with a size-checked broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourstar.functions.calendar import key_date
from hourstar.functions.text import strip
from hourstar.session import bounded_broadcast
from hourstar.sources.landing import HOUR, data_columns


def repeated_ids(current: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids with two or more rows in one hour: their row count and distinct versions.

    Rows are counted per hour and id first; only those of repeated ids are compared whole.
    """
    cols = data_columns(current)
    repeated = (
        current.groupBy(F.col(HOUR).alias("__hour"), F.col(id_col).alias("__id"))
        .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)
    )
    same = (F.col(HOUR) == F.col("__hour")) & F.col(id_col).eqNullSafe(F.col("__id"))
    versions = current.join(repeated, same, "left_semi").groupBy(HOUR, *cols).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy(HOUR, id_col)
        .agg(F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("versions"))
        .withColumn("conflicting", F.col("versions") > 1)
    )


def latest_rows(current: DataFrame, id_col: str = "id") -> DataFrame:
    """Each id's distinct rows from the last hour it appears in, with ``last_hour``.

    The last hour of each id is found from the ids and hours alone; no row is sorted for it.
    """
    cols = data_columns(current)
    last = current.groupBy(F.col(id_col).alias("__id")).agg(F.max(HOUR).alias("last_hour"))
    same = F.col(id_col).eqNullSafe(F.col("__id")) & (F.col(HOUR) == F.col("last_hour"))
    return current.join(last, same).select(*cols, "last_hour").distinct()


def code_pairs_per_hour(current: DataFrame, codes: Sequence[str], id_col: str = "id") -> DataFrame:
    """Per id and hour the single code tuple, or nothing if the id has two different ones."""
    tuples = current.groupBy(id_col, HOUR, *codes).agg(F.count(F.lit(1)).alias("n"))
    per_hour = Window.partitionBy(id_col, HOUR)
    return (
        tuples.withColumn("tuples", F.count(F.lit(1)).over(per_hour))
        .where(F.col("tuples") == 1)
        .select(id_col, HOUR, *codes)
    )


def validity_history(current: DataFrame, codes: Sequence[str], id_col: str = "id") -> DataFrame:
    """Versions of each id's codes: maximal runs of its hours with the same tuple.

    Runs are found as islands: the row number of an hour within the id minus its
    row number within the id and tuple is constant along a run.  Hours where the
    id has two tuples are skipped; gaps in an id's hours do not split a run.
    Every step is per id, so the rows are shuffled once, by id, and the
    grouping and both windows run on that partitioning.
    """
    pairs = code_pairs_per_hour(current.repartition(id_col), codes, id_col)
    by_id = Window.partitionBy(id_col).orderBy(HOUR)
    by_tuple = Window.partitionBy(id_col, *codes).orderBy(HOUR)
    islands = pairs.withColumn(
        "island", F.row_number().over(by_id) - F.row_number().over(by_tuple)
    )
    return islands.groupBy(id_col, *codes, "island").agg(
        F.min(HOUR).alias("valid_from"),
        F.max(HOUR).alias("valid_to"),
        F.count(F.lit(1)).alias("hours"),
    ).drop("island")


def hour_sequence(current: DataFrame) -> DataFrame:
    """The hours with rows, each with its position and its previous and next hour."""
    hours = current.select(HOUR).distinct()
    order = Window.orderBy(HOUR)
    return hours.select(
        HOUR,
        F.row_number().over(order).alias("position"),
        F.lag(HOUR).over(order).alias("prev_hour"),
        F.lead(HOUR).over(order).alias("next_hour"),
    )


def hourly_changes(current: DataFrame, codes: Sequence[str], id_col: str = "id") -> DataFrame:
    """Per hour (after the first): ids, and ids added, removed or with changed codes.

    An id's codes in an hour are its set of distinct code tuples.  Each id-hour
    is compared with the same id at the previous hour by moving a copy of every
    id-hour forward to the next hour and grouping, so no join of ids is needed.
    """
    code_sets = current.repartition(id_col).groupBy(HOUR, id_col).agg(
        F.array_sort(F.collect_set(F.struct(*[F.col(c) for c in codes]))).alias("codes")
    )
    seq = bounded_broadcast(hour_sequence(current).select(HOUR, "next_hour", "prev_hour"))
    with_seq = code_sets.join(seq, HOUR)
    now = with_seq.select(
        HOUR, id_col, F.col("codes").alias("cur"), F.lit(None).cast(code_sets.schema["codes"].dataType).alias("prev"),
        F.col("prev_hour").isNotNull().alias("has_prev_hour"),
    )
    moved = with_seq.where(F.col("next_hour").isNotNull()).select(
        F.col("next_hour").alias(HOUR), id_col, F.lit(None).cast(code_sets.schema["codes"].dataType).alias("cur"),
        F.col("codes").alias("prev"), F.lit(True).alias("has_prev_hour"),
    )
    both = now.unionByName(moved).groupBy(HOUR, id_col).agg(
        F.first("cur", ignorenulls=True).alias("cur"),
        F.first("prev", ignorenulls=True).alias("prev"),
        F.max("has_prev_hour").alias("has_prev_hour"),
    )
    return (
        both.where(F.col("has_prev_hour"))
        .groupBy(HOUR)
        .agg(
            F.count(F.col("cur")).alias("ids"),
            F.count(F.when(F.col("cur").isNotNull() & F.col("prev").isNull(), True)).alias("added"),
            F.count(F.when(F.col("cur").isNull() & F.col("prev").isNotNull(), True)).alias("removed"),
            F.count(
                F.when(F.col("cur").isNotNull() & F.col("prev").isNotNull() & ~(F.col("cur") == F.col("prev")), True)
            ).alias("changed"),
        )
    )


def code_churn(current: DataFrame, codes: Sequence[str], id_col: str = "id") -> DataFrame:
    """Per UTC day and id whose codes changed: how often, the codes before the first change and after the last.

    Codes are compared without outer white space, each hour with the id's hour
    before it, even days earlier.  An hour in which the id has a NULL code, or
    rows that differ in codes, is skipped.  Rows are shuffled once, by id.
    """
    trimmed = [strip(F.col(c)).alias(c) for c in codes]
    unknown = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in codes])
    hours = (
        current.select(id_col, HOUR, F.struct(*trimmed).alias("codes"), unknown.alias("unknown")).repartition(id_col)
        .groupBy(id_col, HOUR).agg(F.min("codes").alias("codes"), F.max("codes").alias("other"), F.max("unknown").alias("unknown"))
        .where(~F.col("unknown") & (F.col("codes") == F.col("other")))
    )
    changed = hours.withColumn("before", F.lag("codes").over(Window.partitionBy(id_col).orderBy(HOUR))).where("before != codes")
    return changed.groupBy(key_date(F.col(HOUR)).alias("calendar_day"), id_col).agg(
        F.count(F.lit(1)).alias("changes"), F.min_by("before", HOUR).alias("before"), F.max_by("codes", HOUR).alias("after")
    )


def carried_snapshots(current: DataFrame, wanted: DataFrame, id_col: str = "id") -> DataFrame:
    """For each wanted hour and id, the id's rows from its latest hour not after it.

    ``wanted`` holds ``partition_time`` and ``id_col``.  Rows come back under the
    wanted hour, with the hour they are from as ``source_hour``.  The source hour
    is found from hours and ids alone, so a snapshot row moves only to its wanted hours.
    """
    present = current.select(id_col, HOUR, F.col(HOUR).alias("seen"), F.lit(False).alias("asked"))
    asked = wanted.select(id_col, HOUR, F.lit(None).cast("string").alias("seen"), F.lit(True).alias("asked"))
    hours = present.unionByName(asked).groupBy(id_col, HOUR).agg(F.max("seen").alias("seen"), F.max("asked").alias("asked"))
    so_far = Window.partitionBy(id_col).orderBy(HOUR).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = hours.withColumn("source_hour", F.max("seen").over(so_far)).where(F.col("asked") & F.col("source_hour").isNotNull())
    found = found.select(F.col(id_col).alias("__id"), F.col(HOUR).alias("__hour"), "source_hour")
    rows = current.join(found, (F.col(id_col) == F.col("__id")) & (F.col(HOUR) == F.col("source_hour")))
    return rows.select(F.col("__hour").alias(HOUR), *data_columns(current), "source_hour")


def snapshot_gaps(current: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids missing from some of the table's hours between their first and last hour."""
    seq = bounded_broadcast(hour_sequence(current).select(HOUR, "position"))
    per_id = (
        current.select(id_col, HOUR).repartition(id_col).distinct().join(seq, HOUR)
        .groupBy(id_col)
        .agg(
            F.min(HOUR).alias("first_hour"),
            F.max(HOUR).alias("last_hour"),
            F.count(F.lit(1)).alias("hours_present"),
            (F.max("position") - F.min("position") + 1).alias("span"),
        )
    )
    return per_id.select(
        id_col, "first_hour", "last_hour", "hours_present",
        (F.col("span") - F.col("hours_present")).alias("hours_missing"),
    ).where(F.col("hours_missing") > 0)
