"""A small hand-made star covering orphans, NULL keys, repeated dimension ids and a missing hour."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourstar.operators.star import hot_keys, star_dimensions, star_join
from hourstar.operators.summaries import counts, totals
from hourstar.plans import star
from hourstar.plans.common import wide_all_hours
from hourstar.plans.jobs import open_space

H0, H1 = "2022052200", "2022052201"
T0 = dt.datetime(2022, 5, 22, 2, tzinfo=dt.timezone.utc)

FACT = [
    (1, 1, 1, 1, "a", 10.0, H0),
    (2, 1, 2, 1, "a", 20.0, H0),
    (3, 2, 2, 1, "b", None, H0),
    (4, 9, 1, 1, "b", 40.0, H0),
    (5, None, 1, 1, "c", 50.0, H0),
    (6, 2, 1, 2, None, 60.0, H0),
    (7, 1, 1, 1, "a", 70.0, H1),
]
DIM_1 = [(1, "x", "p", H0), (2, "x", "q", H0), (1, "z", "z", H1), (9, "z", "z", H1)]
DIM_2 = [(1, "m", H0), (2, "n", H0), (1, "m", H1)]
DIM_3 = [(1, "u", H0), (2, "v", H0), (2, "w", H0)]


@pytest.fixture
def golden(spark, scratch):
    fact = spark.createDataFrame(
        [r[:5] + (r[5], 1.0, 1.0, 1.0, 1.0, r[6], T0) for r in FACT],
        "id bigint, id_1 bigint, id_2 bigint, id_3 bigint, code1 string, metric_1 double, metric_2 double, "
        "metric_3 double, metric_4 double, metric_5 double, partition_time string, loaded_at timestamp",
    )
    d1 = spark.createDataFrame([r + (T0,) for r in DIM_1], "id bigint, code1 string, code2 string, partition_time string, loaded_at timestamp")
    d2 = spark.createDataFrame([r + (T0,) for r in DIM_2], "id bigint, code1 string, partition_time string, loaded_at timestamp")
    d3 = spark.createDataFrame([r + (T0,) for r in DIM_3], "id bigint, code1 string, partition_time string, loaded_at timestamp")
    for name, df in (("fact_table", fact), ("dimension_1", d1), ("dimension_2", d2), ("dimension_3", d3)):
        df.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_hour_join_drops_and_multiplies(spark, golden):
    wide0 = star.wide_table_flat_export(spark, golden, H0)
    assert sorted(r.id for r in wide0.collect()) == [1, 2, 3, 6, 6]
    assert star.wide_table_flat_export(spark, golden, H1).count() == 0


def test_a_second_run_replaces_the_table_of_its_space(spark, golden):
    space = open_space(spark, "test_replace")
    assert star.build_wide_table(spark, golden, H0, space).count() == 5
    star.build_wide_table(spark, golden, H1, space)
    assert spark.table(space.table("wide_table")).count() == 0
    assert len(spark.catalog.listTables(space.database)) == 1


def test_summaries_of_the_golden_hour(spark, golden):
    a1 = {r.code1: r.total_metric_1 for r in star.semantic_code_1_totals(spark, golden, H0).collect()}
    assert a1 == {"a": 30.0, "b": None, None: 120.0}
    a2 = {(r.dim_1_code1, r.dim_1_code2): r.total_metric_1
          for r in star.semantic_dim_1_code_1_2_totals(spark, golden, H0).collect()}
    assert a2 == {("x", "p"): 30.0, ("x", "q"): 120.0}
    a3 = {r.dim_2_code1: r.total_metric_1 for r in star.semantic_dim_2_code_1_totals(spark, golden, H0).collect()}
    assert a3 == {"m": 130.0, "n": 20.0}
    a4 = {r.code1: r.row_count for r in star.count_by_code_hour(spark, golden, H0).collect()}
    assert a4 == {"a": 2, "b": 1, None: 2}


def test_all_hours_equals_each_hour(spark, golden):
    every = wide_all_hours(spark, golden)
    assert sorted(r.id for r in every.where(F.col("partition_time") == H0).collect()) == [1, 2, 3, 6, 6]
    assert every.where(F.col("partition_time") == H1).count() == 0


def test_loss_by_hour(spark, golden):
    rows = {r.partition_time: r for r in star.star_join_loss_by_hour(spark, golden).collect()}
    h0 = rows[H0]
    assert (h0.fact_rows, h0.no_dim_1, h0.no_dim_2, h0.no_dim_3, h0.kept_rows, h0.wide_rows) == (6, 2, 0, 0, 4, 5)
    h1 = rows[H1]
    assert (h1.fact_rows, h1.no_dim_3, h1.kept_rows, h1.wide_rows) == (1, 1, 0, 0)


def test_whole_table_join_without_hours(spark):
    fact = spark.createDataFrame([(1, 1, "a"), (2, 2, "b"), (3, None, "c")], "id_1 bigint, id_2 bigint, code1 string")
    d1 = spark.createDataFrame([(1, "x"), (1, "y"), (2, "z")], "id bigint, code1 string")
    d2 = spark.createDataFrame([(1, "m"), (2, "n")], "id bigint, code1 string")
    wide = star_join(fact, star_dimensions([d1, d2]))
    assert {r.code1: r.row_count for r in counts(wide, ["code1"]).collect()} == {"a": 2, "b": 1}
    assert wide.schema["dim_1"].dataType.fieldNames() == ["id", "code1"]


def test_totals_keep_nan_and_null_groups(spark):
    df = spark.createDataFrame([("a", float("nan")), ("a", 1.0), (None, 2.0), ("b", None)], "code1 string, metric_1 double")
    got = {r.code1: r.total_metric_1 for r in totals(df, ["code1"], ["metric_1"]).collect()}
    assert got["b"] is None and got[None] == 2.0 and got["a"] != got["a"]


def test_salted_join_equals_plain_join(spark, golden):
    from hourstar.plans.common import current

    fact = current(spark, golden, "fact_table").drop("loaded_at")
    dims = star_dimensions([current(spark, golden, f"dimension_{k}") for k in (1, 2, 3)])
    plain = star_join(fact, dims, same_hour=True, hot_share=None)
    salted = star_join(fact, dims, same_hour=True, hot_share=0.2, salts=4)
    assert salted.columns == plain.columns
    assert sorted(map(repr, salted.collect())) == sorted(map(repr, plain.collect()))


def test_hot_keys_are_found_in_quiet_hours_too(spark):
    rows = [(i, i % 7, "H0") for i in range(3000)] + [(5 if i % 3 == 0 else i, None, "H1") for i in range(30)]
    df = spark.createDataFrame(rows, "id_1 bigint, id_2 bigint, partition_time string")
    hot = hot_keys(df, ["id_1", "id_2"], 0.2, by_hour=True)
    assert {c: [tuple(r) for r in f.collect()] for c, f in hot.items()} == {"id_1": [("H1", 5)]}
    assert hot_keys(df, ["id_1", "id_2"], 0.2, by_hour=False) == {}


def test_exact_duplicates(spark):
    from hourstar.operators.audit import exact_duplicates

    # Made-up landing rows: two copies in one load, a NaN pair, a -0.0/0.0 pair and a NULL pair.
    rows = [
        (1, 1.0, "H0", T0), (1, 1.0, "H0", T0), (1, 1.0, "H0", T0),
        (2, float("nan"), "H0", T0), (2, float("nan"), "H0", T0),
        (3, -0.0, "H0", T0), (3, 0.0, "H0", T0),
        (4, None, "H1", T0), (4, None, "H1", T0), (5, 2.0, "H1", T0),
    ]
    df = spark.createDataFrame(rows, "id bigint, metric_1 double, partition_time string, loaded_at timestamp")
    expected = {("H0", 3, 4), ("H1", 1, 1)}
    assert {(r.partition_time, r.duplicated_rows, r.extra_rows) for r in exact_duplicates(df).collect()} == expected
