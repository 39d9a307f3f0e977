"""Value-frequency profiles of fact columns: distinct counts, quantiles, top values and skew.

All use mergeable partial aggregates (HyperLogLog++, quantile summaries, counts
per value), so a hot value is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourstar.sources.landing import HOUR


def distinct_by_hour(current: DataFrame, column: str, rsd: float = 0.01) -> DataFrame:
    """Per hour: exact rows and approximate distinct non-NULL values of ``column``."""
    return current.groupBy(HOUR).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct(column, rsd).alias(f"approx_distinct_{column}"),
    )


def quantiles_by_key(current: DataFrame, key: str, value: str, accuracy: int = 10_000) -> DataFrame:
    """Per key: exact count of non-NULL, non-NaN values, approximate median and 90th percentile."""
    v = F.when(~F.isnan(F.col(value)), F.col(value))
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return current.groupBy(key).agg(F.count(v).alias("n"), q.alias("q")).select(
        key, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")
    )


def top_values(current: DataFrame, column: str, k: int = 10, name: str = "approx_rows") -> DataFrame:
    """The ``k`` most frequent non-NULL values with their counts.

    Counts are exact (one partial aggregate per value) and only the top ``k``
    rows are kept by a bounded top-k, not a full sort.
    """
    counted = current.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(name))
    return counted.orderBy(F.col(name).desc(), F.col(column)).limit(k)


def key_skew(current: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: rows, NULLs, distinct values and the most frequent value's rows and share."""
    pairs = current.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.*")
    per_value = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
        F.count(F.when(F.col("value").isNotNull(), True)).alias("distinct_values"),
        F.max(F.when(F.col("value").isNotNull(), F.col("n"))).alias("top_rows"),
    ).withColumn("top_share", F.col("top_rows") / F.col("row_count"))


def case_space_variants(current: DataFrame, column: str) -> DataFrame:
    """Exact values whose folded form (outer white space trimmed, lower case) is
    shared by another exact value, with their row counts."""
    counted = current.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("row_count"))
    folded = counted.withColumn(
        "folded", F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))
    ).withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("folded")))
    return folded.where(F.col("variants") >= 2).select("folded", column, "row_count", "variants")
