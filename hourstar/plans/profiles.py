"""Approximate and frequency profiles of current fact rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hourstar.operators import profiles
from hourstar.plans.common import current
from hourstar.sources.landing import FACT


def approx_distinct_codes_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct ``code3`` values per hour."""
    return profiles.distinct_by_hour(current(spark, root, FACT), "code3")


def approx_metric_quantiles_by_code(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of ``metric_1`` per fact ``code1``."""
    return profiles.quantiles_by_key(current(spark, root, FACT), "code1", "metric_1")


def approx_top_codes(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent fact ``code1`` values."""
    return profiles.top_values(current(spark, root, FACT), "code1", 10)


def key_skew_profile(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent value's share per fact key column, to spot hot keys."""
    return profiles.key_skew(current(spark, root, FACT), ["id_1", "id_2", "id_3", "code1"])


def code_variants(spark: SparkSession, root: str) -> DataFrame:
    """Fact ``code1`` values differing only by case or outer white space."""
    return profiles.case_space_variants(current(spark, root, FACT), "code1")
