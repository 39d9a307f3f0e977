"""Dimension snapshot jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.operators import dimensions as dims
from hourstar.plans.common import StarLoads, current
from hourstar.sources.landing import DIMENSIONS

DIM_1_CODES = ("code1", "code2")


def _codes(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c.startswith("code")]


def _per_dimension(spark, root, build) -> DataFrame:
    loads = StarLoads(spark, root, DIMENSIONS)
    parts = [build(loads.current(t)).select(F.lit(t).alias("table_name"), "*") for t in DIMENSIONS]
    return reduce(DataFrame.unionByName, parts)


def duplicate_dimension_ids(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids with more than one row in a current hourly snapshot."""
    return _per_dimension(spark, root, dims.repeated_ids)


def latest_dimension_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Latest known row of every ``dimension_1`` id, from its last hour."""
    return dims.latest_rows(current(spark, root, "dimension_1"))


def dimension_validity_history(spark: SparkSession, root: str) -> DataFrame:
    """Runs of hours in which a ``dimension_1`` id kept the same code pair."""
    hist = dims.validity_history(current(spark, root, "dimension_1"), DIM_1_CODES)
    return hist.select("id", *DIM_1_CODES, "valid_from", "valid_to", "hours")


def dimension_hourly_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension and hour: ids, and ids added, removed or recoded since the previous hour."""
    return _per_dimension(spark, root, lambda cur: dims.hourly_changes(cur, _codes(cur)))


def dimension_snapshot_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Dimension ids missing from snapshots between their first and last appearance."""
    return _per_dimension(spark, root, dims.snapshot_gaps)


def dimension_code_churn_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per dimension and UTC day, the ids whose codes changed, with old and new codes."""
    def churn(cur: DataFrame) -> DataFrame:
        codes = _codes(cur)
        found = dims.code_churn(cur, codes)
        sides = [
            (F.col(f"{side}.{c}") if c in codes else F.lit(None).cast("string")).alias(f"{c}_{side}")
            for side in ("before", "after") for c in DIM_1_CODES
        ]
        return found.select("calendar_day", "id", "changes", *sides)

    return _per_dimension(spark, root, churn)
