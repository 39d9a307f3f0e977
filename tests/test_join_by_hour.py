"""Wide tables that are written by hour: rows are shuffled once, and large hours are cut into pieces."""

import datetime as dt

from pyspark.sql import functions as F

from hourstar.operators import star as operator
from hourstar.plans.common import StarLoads, wide_for_hours
from hourstar.session import configured
from hourstar.sources.warehouse import JOIN_AS_LAID_OUT

T0 = dt.datetime(2026, 3, 5, 2, tzinfo=dt.timezone.utc)


def build(spark, folder):
    """Two hours of facts with a hot, a NULL and an unmatched key, exact copies, and a repeated dimension id."""
    load = [F.concat(F.lit("202603050"), F.col("id") % 2).alias("partition_time"), F.lit(T0).alias("loaded_at")]
    facts = spark.range(2000).select(
        (F.col("id") % 900).alias("id"), F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 9).cast("long").alias("id_1"),
        F.when(F.col("id") % 50 > 0, F.col("id") % 5).alias("id_2"), (F.col("id") % 3).alias("id_3"), *load)
    facts.write.parquet(f"{folder}/fact_table.parquet")
    for k, ids in ((1, 8), (2, 5), (3, 3)):
        rows = spark.range(2 * ids + 2).select((F.col("id") / 2).cast("long").alias("key"), *load, F.col("id").alias("metric_1"))
        rows.withColumn("key", F.col("key") % ids).withColumnRenamed("key", "id").write.parquet(f"{folder}/dimension_{k}.parquet")


def shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_pieces_of_an_hour_give_the_same_rows(spark, scratch, monkeypatch):
    build(spark, scratch)
    loads = StarLoads(spark, scratch)
    expected = wide_for_hours(loads)
    for rows in (10**6, 300):
        monkeypatch.setattr(operator, "PIECE_ROWS", rows)
        wide = wide_for_hours(loads, by_hour=True)
        assert wide.count() == expected.count() > 0
        assert wide.exceptAll(expected).isEmpty()


def test_fact_rows_are_shuffled_once(spark, scratch):
    build(spark, scratch)
    with configured(spark, JOIN_AS_LAID_OUT | {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        wide = wide_for_hours(StarLoads(spark, scratch), by_hour=True)
        # The fact and each dimension once, and the list of current loads of each.
        assert shuffles(wide) == 8


def test_large_dimensions_are_not_copied_for_every_piece(spark, scratch, monkeypatch):
    build(spark, scratch)
    monkeypatch.setattr(operator, "PIECE_ROWS", 10)
    loads = StarLoads(spark, scratch)
    wide = wide_for_hours(loads, by_hour=True)
    assert "__piece" not in wide._jdf.queryExecution().analyzed().toString()
    assert wide.exceptAll(wide_for_hours(loads)).isEmpty()
