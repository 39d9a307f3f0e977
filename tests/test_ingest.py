"""One table for one hour: land, load, repeat, shrink, empty, evolve and reject."""

import os

import pytest
from pyspark.sql import functions as F

from hourstar.plans.jobs import ingest_table, ingest_table_hour, open_space
from hourstar.sources.warehouse import SchemaChangeError
from tests.conftest import data_dir

H0, H1 = "2026030500", "2026030501"


def partition(spark, space, hour):
    return spark.table(space.table("t")).where(F.col("partition_time") == hour)


def test_ingest_sequence(spark):
    space = open_space(spark, "test_ingest")
    three = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b")], "id bigint, code1 string")
    ingest_table(spark, three, space, "t", H0)
    ingest_table(spark, three.limit(1), space, "t", H1)
    ingest_table(spark, three, space, "t", H0)
    assert partition(spark, space, H0).count() == 3 and partition(spark, space, H1).count() == 1

    grown = spark.createDataFrame([(5, None, 1.5)], "id bigint, code1 string, metric_6 double")
    ingest_table(spark, grown, space, "t", H0)
    assert [r.metric_6 for r in partition(spark, space, H0).collect()] == [1.5]
    assert [r.metric_6 for r in partition(spark, space, H1).collect()] == [None]

    landed = f"{space.landing_root}/t/partition_time={H0}"
    before_files = sorted(os.listdir(landed.replace("file:", "")))
    with pytest.raises(SchemaChangeError):
        ingest_table(spark, spark.createDataFrame([("x",)], "id string"), space, "t", H0)
    assert sorted(os.listdir(landed.replace("file:", ""))) == before_files
    assert partition(spark, space, H0).count() == 1

    ingest_table(spark, spark.createDataFrame([], "id bigint, code1 string"), space, "t", H0)
    assert partition(spark, space, H0).count() == 0 and partition(spark, space, H1).count() == 1


def test_ingest_table_hour_takes_the_latest_load(spark):
    root = data_dir("odd")
    space = open_space(spark, "test_ingest_hour")
    reloaded = (
        spark.read.parquet(f"{root}/fact_table.parquet")
        .groupBy("partition_time").agg(F.count_distinct("loaded_at").alias("n"))
        .where("n > 1").orderBy("partition_time").first()["partition_time"]
    )
    out = ingest_table_hour(spark, root, "fact_table", reloaded, space)
    again = ingest_table_hour(spark, root, "fact_table", reloaded, space)
    log = spark.read.parquet(f"{root}/fact_table.parquet").where(F.col("partition_time") == reloaded)
    latest = log.agg(F.max("loaded_at")).first()[0]
    expected = log.where(F.col("loaded_at") == latest).drop("loaded_at")
    assert sorted(map(repr, again.select(*expected.columns).collect())) == sorted(map(repr, expected.collect()))
    assert out.count() == expected.count()


def test_restart_reloads_exactly_the_unfinished_hours(spark):
    import duckdb

    from hourstar.plans.jobs import restart_failed_loads, restart_unfinished_loads

    root = data_dir("sf0.001")
    got = {(r.table_name, r.partition_time): r.rows_loaded for r in restart_unfinished_loads(spark, root).collect()}
    listed = {(r.table_name, r.partition_time) for r in restart_failed_loads(spark, root).collect()}
    assert set(got) == listed
    con = duckdb.connect()
    for (table, hour), n in got.items():
        expected = con.execute(
            f"SELECT count(*) FROM read_parquet('{root}/{table}.parquet') WHERE partition_time = '{hour}' "
            f"AND loaded_at = (SELECT max(loaded_at) FROM read_parquet('{root}/{table}.parquet') "
            f"WHERE partition_time = '{hour}')"
        ).fetchone()[0]
        assert n == expected


def test_restart_keeps_the_files_of_succeeded_hours_and_empties_hours_without_rows(spark, scratch):
    import datetime as dt

    from hourstar.plans.jobs import restart_failed_loads
    from hourstar.sources.warehouse import load_partitions

    at = dt.datetime(2026, 3, 5, 12, tzinfo=dt.timezone.utc)
    good, failed, gone = "2026030500", "2026030501", "2026030502"
    spark.createDataFrame(
        [(1, good, at), (2, failed, at), (3, failed, at)], "id bigint, partition_time string, loaded_at timestamp"
    ).write.parquet(f"{scratch}/fact_table.parquet")
    spark.createDataFrame(
        [("fact_table", good, "success", at, 1), ("fact_table", failed, "failed", at, 2), ("fact_table", gone, "running", at, 3)],
        "table_name string, partition_time string, state string, start_date timestamp, run_id bigint",
    ).write.parquet(f"{scratch}/load_runs.parquet")
    space = open_space(spark, "test_restart")
    table = space.table("fact_table")
    old = spark.createDataFrame([(10, good), (20, failed), (30, gone)], "id bigint, partition_time string")
    load_partitions(spark, old, table)
    files = spark.table(table).where(f"partition_time = '{good}'").inputFiles()
    listed = restart_failed_loads(spark, scratch, space)
    assert {r.partition_time for r in listed.collect()} == {failed, gone}
    spark.catalog.refreshTable(table)
    assert spark.table(table).where(f"partition_time = '{good}'").inputFiles() == files
    assert sorted(r.id for r in spark.table(table).collect()) == [2, 3, 10]
