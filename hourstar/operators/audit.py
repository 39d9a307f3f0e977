"""Load and data-quality audits of landing logs.

Every audit works on aggregated keys (one row per load, hour or id) as early as
possible; row-level work is a single pass with partial aggregation, so a hot
key or a very large hour never lands in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourstar.session import bounded_broadcast, stored
from hourstar.sources.landing import HOUR, LOADED_AT, data_columns, load_keys


def load_inventory(landing: DataFrame) -> DataFrame:
    """One row per load with its row count, whether it is current and the hour's load count."""
    keys = load_keys(landing)
    per_hour = Window.partitionBy(HOUR)
    return keys.select(
        HOUR,
        LOADED_AT,
        "row_count",
        (F.col(LOADED_AT) == F.max(LOADED_AT).over(per_hour)).alias("is_current"),
        F.count(F.lit(1)).over(per_hour).alias("loads"),
    )


def exact_duplicates(landing: DataFrame) -> DataFrame:
    """Loads holding rows that occur more than once, compared over every column.

    NULL equals NULL and NaN equals NaN, as in grouping.  Rows are first counted
    per load and 64-bit row hash, a shuffle of three narrow columns.  Only the
    rows carrying a repeated hash are compared whole, so a hash collision can
    never count as a copy.
    """
    cols = landing.columns
    # Adding 0.0 turns -0.0 into 0.0, which grouping already treats as equal.
    floats = {f.name for f in landing.schema.fields if f.dataType.typeName() in ("double", "float")}
    hash_cols = [F.col(c) + F.lit(0.0) if c in floats else F.col(c) for c in cols]
    hashed = landing.select(HOUR, LOADED_AT, F.xxhash64(*hash_cols).alias("__hash"))
    repeated = stored(
        hashed.groupBy(HOUR, LOADED_AT, "__hash").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select(HOUR, LOADED_AT, "__hash"),
        "repeated-rows",
    )
    candidates = landing.withColumn("__hash", F.xxhash64(*hash_cols)).join(
        repeated, [HOUR, LOADED_AT, "__hash"], "left_semi"
    ).drop("__hash")
    copies = candidates.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return copies.groupBy(HOUR, LOADED_AT).agg(
        F.count(F.lit(1)).alias("duplicated_rows"),
        F.sum(F.col("n") - 1).alias("extra_rows"),
    )


def reload_differences(landing: DataFrame, id_col: str = "id") -> DataFrame:
    """For hours loaded at least twice: the latest load against the one before it.

    Rows are compared as distinct rows over all data columns.  Ids only in the
    old load are removed, ids only in the new one added, and ids in both whose
    sets of distinct rows differ are changed.
    """
    keys = load_keys(landing)
    ranked = keys.withColumn(
        "rank", F.row_number().over(Window.partitionBy(HOUR).orderBy(F.col(LOADED_AT).desc()))
    ).where(F.col("rank") <= 2)
    pairs = ranked.groupBy(HOUR).agg(
        F.max(F.when(F.col("rank") == 2, F.col(LOADED_AT))).alias("old_loaded_at"),
        F.max(F.when(F.col("rank") == 1, F.col(LOADED_AT))).alias("new_loaded_at"),
        F.sum(F.when(F.col("rank") == 2, F.col("row_count"))).alias("old_rows"),
        F.sum(F.when(F.col("rank") == 1, F.col("row_count"))).alias("new_rows"),
    ).where(F.col("old_loaded_at").isNotNull())
    # Hours loaded once have no pair, so their rows are left out before any shuffle.
    sides = pairs.select(HOUR, F.col("old_loaded_at").alias(LOADED_AT), F.lit(False).alias("is_new")).unionByName(
        pairs.select(HOUR, F.col("new_loaded_at").alias(LOADED_AT), F.lit(True).alias("is_new"))
    )
    rows = landing.join(bounded_broadcast(sides), [HOUR, LOADED_AT], "inner")
    cols = data_columns(landing)
    distinct_rows = rows.groupBy(HOUR, *cols).agg(
        F.max(F.col("is_new").cast("int")).alias("in_new"),
        F.max((~F.col("is_new")).cast("int")).alias("in_old"),
    )
    per_id = distinct_rows.groupBy(HOUR, id_col).agg(
        F.max("in_old").alias("has_old"),
        F.max("in_new").alias("has_new"),
        F.min(F.col("in_old") * F.col("in_new")).alias("same"),
    )
    counted = per_id.groupBy(HOUR).agg(
        F.count(F.when((F.col("has_old") == 1) & (F.col("has_new") == 0), True)).alias("removed_ids"),
        F.count(F.when((F.col("has_old") == 0) & (F.col("has_new") == 1), True)).alias("added_ids"),
        F.count(
            F.when((F.col("has_old") == 1) & (F.col("has_new") == 1) & (F.col("same") == 0), True)
        ).alias("changed_ids"),
    )
    return pairs.join(counted, HOUR, "left").select(
        HOUR,
        "old_loaded_at",
        "new_loaded_at",
        "old_rows",
        "new_rows",
        F.coalesce("removed_ids", F.lit(0)).alias("removed_ids"),
        F.coalesce("added_ids", F.lit(0)).alias("added_ids"),
        F.coalesce("changed_ids", F.lit(0)).alias("changed_ids"),
    )


def column_presence(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: first and last hour with a value, NULL rows and all rows.

    One aggregation over all columns, then unpivoted; NaN is a value, not NULL.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(columns):
        has = F.col(c).isNotNull()
        aggs += [
            F.min(F.when(has, F.col(HOUR))).alias(f"__f{i}"),
            F.max(F.when(has, F.col(HOUR))).alias(f"__l{i}"),
            F.count(F.when(~has, True)).alias(f"__n{i}"),
        ]
    one = current.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__f{i}").alias("first_hour"),
                F.col(f"__l{i}").alias("last_hour"),
                F.col(f"__n{i}").alias("null_rows"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return one.select(F.inline(entries), F.col("__rows").alias("row_count"))


def _clean(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def metric_profile(current: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Per hour and metric: values, NULLs, NaNs and min, max, sum of the values."""
    aggs = []
    for i, m in enumerate(metrics):
        v = _clean(m)
        aggs += [
            F.count(v).alias(f"__c{i}"),
            F.count(F.when(F.col(m).isNull(), True)).alias(f"__z{i}"),
            F.count(F.when(F.isnan(F.col(m)), True)).alias(f"__n{i}"),
            F.min(v).alias(f"__lo{i}"),
            F.max(v).alias(f"__hi{i}"),
            F.sum(v).alias(f"__s{i}"),
        ]
    per_hour = current.groupBy(HOUR).agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"__c{i}").alias("value_count"),
                F.col(f"__z{i}").alias("nulls"),
                F.col(f"__n{i}").alias("nans"),
                F.col(f"__lo{i}").alias("min_value"),
                F.col(f"__hi{i}").alias("max_value"),
                F.col(f"__s{i}").alias("sum_value"),
            )
            for i, m in enumerate(metrics)
        ]
    )
    return per_hour.select(HOUR, F.inline(entries))


def range_flags(current: DataFrame, metrics: Sequence[str], low: float = 1.0, high: float = 100.0) -> DataFrame:
    """Rows with at least one metric below ``low``, above ``high`` or NaN, with a
    ``violations`` array naming each ``(metric, kind)``.  NULL is not a violation."""
    kinds = []
    for m in metrics:
        c = F.col(m)
        nan = F.isnan(c)
        kinds += [
            F.when(c < low, F.struct(F.lit(m).alias("metric"), F.lit("below").alias("kind"))),
            F.when((c > high) & ~nan, F.struct(F.lit(m).alias("metric"), F.lit("above").alias("kind"))),
            F.when(nan, F.struct(F.lit(m).alias("metric"), F.lit("nan").alias("kind"))),
        ]
    flagged = current.withColumn("violations", F.filter(F.array(*kinds), lambda x: x.isNotNull()))
    return flagged.where(F.size("violations") > 0)


def range_violation_counts(flagged: DataFrame) -> DataFrame:
    """Per hour and metric: counts of values below, above and NaN."""
    v = flagged.select(HOUR, F.explode("violations").alias("v"))
    return (
        v.groupBy(HOUR, F.col("v.metric").alias("metric"))
        .agg(
            F.count(F.when(F.col("v.kind") == "below", True)).alias("below"),
            F.count(F.when(F.col("v.kind") == "above", True)).alias("above"),
            F.count(F.when(F.col("v.kind") == "nan", True)).alias("nans"),
        )
    )
