"""Grouped summaries of a wide table: metric sums and row counts per key.

Standard SQL rules hold: a NULL key is its own group, ``sum`` skips NULLs, an
all-NULL group sums to NULL and a NaN makes the sum NaN.  Sums are partially
aggregated before the shuffle, so a hot key costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_METRICS = tuple(f"metric_{i}" for i in range(1, 6))


def lift(path: str) -> Column:
    """A nested field ``s.f`` as a column named ``s_f``."""
    return F.col(path).alias(path.replace(".", "_"))


def metric_sums(metrics: Sequence[str] = DEFAULT_METRICS, prefix: str = "total_") -> list[Column]:
    return [F.sum(F.col(m)).alias(f"{prefix}{m}") for m in metrics]


def totals(
    df: DataFrame,
    keys: Sequence[str | Column],
    metrics: Sequence[str] = DEFAULT_METRICS,
    row_count: str | None = None,
) -> DataFrame:
    """Sum each fact metric per key; nested keys such as ``dim_1.code1`` are lifted.

    With ``row_count`` a count of rows per group is added under that name, placed
    before the sums.
    """
    key_cols = [lift(k) if isinstance(k, str) and "." in k else k for k in keys]
    aggs = metric_sums(metrics)
    if row_count:
        aggs = [F.count(F.lit(1)).alias(row_count), *aggs]
    return df.groupBy(*key_cols).agg(*aggs)


def counts(df: DataFrame, keys: Sequence[str | Column], name: str = "row_count") -> DataFrame:
    """Rows per key."""
    key_cols = [lift(k) if isinstance(k, str) and "." in k else k for k in keys]
    return df.groupBy(*key_cols).agg(F.count(F.lit(1)).alias(name))
