"""A hot fact key is found and salted in the star join, with unchanged results."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from hourstar.operators.star import star_dimensions, star_join
from hourstar.plans import star
from hourstar.plans.common import StarLoads, wide_all_hours
from hourstar.plans.jobs import named_space

T0 = dt.datetime(2026, 3, 5, 2, tzinfo=dt.timezone.utc)


def build(spark, folder):
    n = 20_000
    fact = spark.range(n).select(
        F.col("id"),
        F.when(F.col("id") % 5 < 2, F.lit(1)).otherwise(F.col("id") % 50 + 1).alias("id_1"),
        (F.col("id") % 7 + 1).alias("id_2"),
        (F.col("id") % 3 + 1).alias("id_3"),
        (F.col("id") % 11).cast("string").alias("code1"),
        (F.col("id") % 13).cast("double").alias("metric_1"),
        F.lit("2026030500").alias("partition_time"),
        F.lit(T0).alias("loaded_at"),
    )
    fact.write.parquet(f"{folder}/fact_table.parquet")
    for k, ids in ((1, 50), (2, 7), (3, 3)):
        spark.range(1, ids + 1).select(
            F.col("id"), (F.col("id") % 4).cast("string").alias("code1"),
            F.lit("2026030500").alias("partition_time"), F.lit(T0).alias("loaded_at"),
        ).write.parquet(f"{folder}/dimension_{k}.parquet")


def test_hot_key_is_salted_and_results_unchanged(spark, scratch):
    build(spark, scratch)
    loads = StarLoads(spark, scratch)
    wide = wide_all_hours(spark, scratch, loads)
    plan = wide._jdf.queryExecution().optimizedPlan().toString()
    assert "__s0d" in plan and "explode" in plan
    fact = loads.current("fact_table").drop("loaded_at")
    plain = star_join(fact, star_dimensions([loads.current(f"dimension_{k}") for k in (1, 2, 3)]), same_hour=True, hot_share=None)
    got = wide.groupBy("code1").agg(F.count(F.lit(1)).alias("n"), F.sum("metric_1").alias("s"))
    want = plain.groupBy("code1").agg(F.count(F.lit(1)).alias("n"), F.sum("metric_1").alias("s"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert wide.count() == 20_000


def test_combinations_of_a_hot_key_are_spread(spark, scratch):
    build(spark, scratch)
    keys = star.fact_key_counts(spark, scratch)
    assert "__s0d" in keys._jdf.queryExecution().optimizedPlan().toString()
    rows = keys.collect()
    assert sum(r.n for r in rows) == 20_000 and {(r.m_1, r.m_2, r.m_3) for r in rows} == {(1, 1, 1)}
    counts = {r.code1: r.row_count for r in star.task_flow_star_counts(spark, scratch).collect()}
    assert counts == {str(c): len(range(c, 20_000, 11)) for c in range(11)}


def test_left_join_spreads_null_keys_and_keeps_their_rows(spark):
    fact = spark.createDataFrame([(i, None if i % 3 else i % 5) for i in range(300)], "id long, id_1 long")
    dim = spark.createDataFrame([(0, "a"), (1, "b"), (1, "c")], "id long, code1 string")
    joined = star_join(fact, star_dimensions([dim]), how="left")
    got = joined.groupBy("dim_1.code1").count().collect()
    assert {r.code1: r["count"] for r in got} == {"a": 20, "b": 20, "c": 20, None: 260}


def test_an_hour_without_matches_after_a_reload_becomes_empty(spark, scratch):
    build(spark, scratch)
    space = named_space(spark, f"hs_emptied_{uuid.uuid4().hex[:8]}")
    assert star.wide_table_all_hours(spark, scratch, space).count() == 20_000
    reload = spark.createDataFrame([(999, "x", "2026030500", T0 + dt.timedelta(days=1))], "id long, code1 string, partition_time string, loaded_at timestamp")
    reload.write.mode("append").parquet(f"{scratch}/dimension_1.parquet")
    assert star.wide_table_all_hours(spark, scratch, space).count() == 0
