"""Summaries over all hours, corrected by differences as loads arrive.

Per hour, each summary group's contribution is stored.  A step takes the old
contributions of the hours that it touches from the cumulative groups and adds the
new ones; no other hour is read.  For that to leave no trace, totals are kept in a
form from which a contribution can be taken away exactly: decimal sums, with
counts of the values that a decimal cannot hold (NaN, infinite and huge ones).  Only
groups that have such values now are summed from the stored contributions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.operators.summaries import DEFAULT_METRICS
from hourstar.plans.common import StarLoads, wide_for_hours
from hourstar.plans.incremental import applied_loads, arrivals
from hourstar.plans.jobs import Space, open_space
from hourstar.sources.landing import HOUR
from hourstar.sources.warehouse import store_part

EXACT = "decimal(38,18)"
LARGEST_EXACT = 1e12
GROUP = ("summary", "key_1", "key_2")
SUMMARIES = {
    "semantic_code_1_totals": ("code1",),
    "semantic_dim_1_code_1_totals": ("dim_1_code1", "dim_1_code2"),
    "semantic_dim_2_code_1_2_totals": ("dim_2_code1",),
}
KEPT = ("wide_rows", *[f"{part}_{m}" for m in DEFAULT_METRICS for part in ("values", "odd", "exact")])


def contributions(wide: DataFrame) -> DataFrame:
    """What each hour gives to each group of the summaries, in one pass over its wide rows."""
    flat = wide.select(
        HOUR, "code1", F.col("dim_1.code1").alias("dim_1_code1"), F.col("dim_1.code2").alias("dim_1_code2"), F.col("dim_2.code1").alias("dim_2_code1"), *DEFAULT_METRICS)
    keys = [k for columns in SUMMARIES.values() for k in columns]

    def parts(m: str) -> list[Column]:
        exact = F.abs(m) <= LARGEST_EXACT  # NaN is greater than any number
        return [
            F.count(m).alias(f"values_{m}"), F.count_if(~exact).alias(f"odd_{m}"),
            F.coalesce(F.sum(F.when(exact, F.col(m)).cast(EXACT)), F.lit(0)).cast(EXACT).alias(f"exact_{m}"), F.sum(m).alias(f"sum_{m}")]

    grouped = flat.groupingSets([[HOUR, *columns] for columns in SUMMARIES.values()], HOUR, *keys).agg(
        F.grouping_id(HOUR, *keys).alias("level"), F.count(F.lit(1)).alias("wide_rows"), *[p for m in DEFAULT_METRICS for p in parts(m)])
    key_1 = key_2 = name = F.lit(None).cast("string")
    for summary, columns in SUMMARIES.items():
        level = sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k not in columns)
        here = F.col("level") == level
        name, key_1 = F.when(here, summary).otherwise(name), F.when(here, F.col(columns[0])).otherwise(key_1)
        if len(columns) > 1:
            key_2 = F.when(here, F.col(columns[1])).otherwise(key_2)
    return grouped.select(
        HOUR, name.alias("summary"), key_1.alias("key_1"), key_2.alias("key_2"), *KEPT, *[f"sum_{m}" for m in DEFAULT_METRICS])


def current_contributions(spark: SparkSession, space: Space, before: int, hours: list[str] | None = None) -> DataFrame:
    """The stored contributions of each hour from the last step below ``before`` that touched it."""
    ledger = spark.table(applied_loads(spark, space)).where(F.col("step") < before)
    if hours is not None:
        ledger = ledger.where(F.col(HOUR).isin(hours))
    latest = ledger.groupBy(HOUR).agg(F.max("step").alias("step"))
    return spark.table(space.table("hour_contributions")).join(latest, [HOUR, "step"], "left_semi")


def star_totals_to_date(spark: SparkSession, root: str, space: Space | None = None, max_steps: int | None = None) -> DataFrame:
    """The three summaries over all hours together, kept up to date step by arrival day.

    A load replaces only what its hour had contributed.  Loads applied are recorded
    after both tables are written, and each step's rows replace those of an earlier
    try, so a stopped run continues with the same result.  Pass its ``space`` to do so;
    ``max_steps`` bounds how many steps this call applies.  Decimal sums keep 18
    digits after the point.

    Returns ``summary, key_1, key_2, wide_rows`` and five metric totals.
    """
    space = space or open_space(spark, "totals_to_date")
    star, ledger = StarLoads(spark, root), applied_loads(spark, space)
    hourly, cumulative = space.table("hour_contributions"), space.table("cumulative_summaries")
    for new in arrivals(spark, star, ledger, max_steps):
        store_part(contributions(wide_for_hours(star, new.hours, among=new.seen)), hourly, "step", new.step)
        changes = spark.table(hourly).where(F.col("step") == new.step).select(*GROUP, *KEPT)
        if new.step > 0:
            old = current_contributions(spark, space, new.step, new.hours)
            before = spark.table(cumulative).where(F.col("step") == new.step - 1)
            changes = changes.union(old.select(*GROUP, *[(-F.col(c)).cast(old.schema[c].dataType).alias(c) for c in KEPT])).union(before.select(*GROUP, *KEPT))
        kinds = {c: changes.schema[c].dataType for c in KEPT}
        total = changes.groupBy(*GROUP).agg(*[F.sum(c).cast(kinds[c]).alias(c) for c in KEPT]).where("wide_rows > 0")
        store_part(total, cumulative, "step", new.step)
    last = spark.table(ledger).agg(F.max("step").alias("step")).first()["step"]
    if last is None:
        empty = f"summary string, key_1 string, key_2 string, wide_rows bigint, {', '.join(f'total_{m} double' for m in DEFAULT_METRICS)}"
        return spark.createDataFrame([], empty)
    totals = spark.table(cumulative).where(F.col("step") == last)
    odd = totals.where(sum((F.col(f"odd_{m}") for m in DEFAULT_METRICS), F.lit(0)) > 0).select(*[F.col(g).alias(f"of_{g}") for g in GROUP])

    def same(left: str, right: str) -> Column:
        return (F.col(left + "summary") == F.col(right + "summary")) & F.col(left + "key_1").eqNullSafe(F.col(right + "key_1")) & F.col(left + "key_2").eqNullSafe(F.col(right + "key_2"))

    summed = (
        current_contributions(spark, space, last + 1).join(odd, same("", "of_"), "left_semi")
        .groupBy(*[F.col(g).alias(f"of_{g}") for g in GROUP]).agg(*[F.sum(f"sum_{m}").alias(f"sum_{m}") for m in DEFAULT_METRICS])
    )
    return totals.join(summed, same("", "of_"), "left").select(
        *GROUP, "wide_rows",
        *[F.when(F.col(f"odd_{m}") > 0, F.col(f"sum_{m}")).when(F.col(f"values_{m}") > 0, F.col(f"exact_{m}").cast("double")).alias(f"total_{m}") for m in DEFAULT_METRICS])
