"""Landing folders and warehouse partitions: repeat, shrink, empty, evolve, relax and reject."""

import uuid

import pytest
from pyspark.sql import functions as F

from hourstar.sources.landing import land, read_landing
from hourstar.sources.warehouse import SchemaChangeError, load_partition, query_to_table

H0, H1 = "2022052200", "2022052201"
SCHEMA = "id bigint, code1 string"


def rows(spark, n, schema=SCHEMA):
    return spark.createDataFrame([(i, f"c{i}") for i in range(n)], schema)


def test_landing_replaces_one_hour(spark, scratch):
    land(rows(spark, 3), scratch, "t", H0)
    land(rows(spark, 2), scratch, "t", H1)
    land(rows(spark, 3), scratch, "t", H0)
    assert read_landing(spark, scratch, "t", H0).count() == 3
    land(rows(spark, 1), scratch, "t", H0)
    assert read_landing(spark, scratch, "t", H0).count() == 1
    land(rows(spark, 0), scratch, "t", H0)
    assert read_landing(spark, scratch, "t", H0).count() == 0
    assert read_landing(spark, scratch, "t", H1).count() == 2


def test_landing_refuses_to_overwrite_its_own_source(spark, scratch):
    land(rows(spark, 2), scratch, "t", H0)
    with pytest.raises(ValueError):
        land(read_landing(spark, scratch, "t", H0), scratch, "t", H0)


@pytest.fixture
def table(spark, scratch):
    db = f"hs_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    return f"{db}.t"


def counts(spark, table):
    return {r.partition_time: r["count"] for r in spark.table(table).groupBy("partition_time").count().collect()}


def test_write_sequence(spark, table):
    load_partition(spark, rows(spark, 3), table, H0)
    load_partition(spark, rows(spark, 2), table, H1)
    assert counts(spark, table) == {H0: 3, H1: 2}
    load_partition(spark, rows(spark, 3), table, H0)
    assert counts(spark, table) == {H0: 3, H1: 2}
    load_partition(spark, rows(spark, 1), table, H0)
    assert counts(spark, table) == {H0: 1, H1: 2}
    load_partition(spark, rows(spark, 0), table, H0)
    assert counts(spark, table) == {H1: 2}

    evolved = spark.createDataFrame([(1.5, "x", 7)], "metric_1 double, code1 string, id bigint")
    load_partition(spark, evolved, table, H0)
    got = {r.partition_time: r for r in spark.table(table).collect()}
    assert got[H0].metric_1 == 1.5 and got[H0].id == 7
    assert all(r.metric_1 is None for r in spark.table(table).where(F.col("partition_time") == H1).collect())

    relaxed = spark.createDataFrame([(None,)], "id bigint")
    load_partition(spark, relaxed, table, H0)
    only = spark.table(table).where(F.col("partition_time") == H0).collect()
    assert len(only) == 1 and only[0].id is None and only[0].code1 is None

    before = sorted(map(repr, spark.table(table).collect()))
    with pytest.raises(SchemaChangeError):
        load_partition(spark, spark.createDataFrame([(1.0,)], "id double"), table, H0)
    assert sorted(map(repr, spark.table(table).collect())) == before


def test_bad_hour_is_rejected(spark, table):
    with pytest.raises(ValueError):
        load_partition(spark, rows(spark, 1), table, "2022052224")


def test_query_to_table_replaces(spark, scratch):
    db = f"hs_test_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    for _ in range(2):
        out = query_to_table(spark, f"{db}.conn", sql="SELECT 1 AS ID, 'A' AS CODE")
        assert [tuple(r) for r in out.collect()] == [(1, "A")]
    sql_file = f"{scratch}/q.sql"
    with open(sql_file, "w") as f:
        f.write("SELECT :n AS n")
    out = query_to_table(spark, f"{db}.p", sql="SELECT 0 AS n", sql_file=sql_file, params={"n": 5})
    assert [r.n for r in out.collect()] == [5]
    with pytest.raises(ValueError):
        query_to_table(spark, f"{db}.x")
