"""Column functions: hour keys, calendar labels and report text."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hourstar.functions.calendar import day_name, day_type, hour_key, hour_start, parse_hour_key, utc_date
from hourstar.functions.text import format_total


def test_hour_key_round_trip_and_zone_independence(spark):
    ts = [dt.datetime(2022, 5, 22, 0, 59, 59, tzinfo=dt.timezone.utc),
          dt.datetime(2026, 3, 8, 2, 30, tzinfo=dt.timezone.utc),
          dt.datetime(1969, 12, 31, 23, 15, tzinfo=dt.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        out = df.select(hour_key(F.col("ts")).alias("k"),
                        hour_key(parse_hour_key(hour_key(F.col("ts")))).alias("k2"),
                        (hour_start(F.col("ts")) == parse_hour_key(hour_key(F.col("ts")))).alias("same")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert [r.k for r in out] == ["2022052200", "2026030802", "1969123123"]
    assert all(r.k == r.k2 and r.same for r in out)


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("bad", ["2022052224", "20220522", "2022-05-22", "abcdefghij", "2022130100", "2022023100"])
def test_parse_hour_key_rejects_bad_keys(spark, bad, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            spark.createDataFrame([(bad,)], "k string").select(parse_hour_key(F.col("k"))).collect()
        ok = spark.createDataFrame([("2024022923",), (None,)], "k string").select(parse_hour_key(F.col("k")).alias("t"))
        assert [r.t is None for r in ok.collect()] == [False, True]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_day_labels(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2022, 5, 22, 12, tzinfo=dt.timezone.utc),), (dt.datetime(2022, 5, 23, 0, tzinfo=dt.timezone.utc),)],
        "ts timestamp",
    )
    out = df.select(day_type(utc_date(F.col("ts"))).alias("t"), day_name(utc_date(F.col("ts"))).alias("n")).collect()
    assert [(r.t, r.n) for r in out] == [("weekend", "sunday"), ("weekday", "monday")]


def test_format_total_rounds_like_python(spark):
    values = [2.0**60, 7.3e13 + 0.37, 0.995, 41.999, 0.125, 2.675, -2.675, 0.0, 1234567.891, 1e9, -0.004]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.m for r in df.select(format_total(F.col("x")).alias("m")).collect()]
    assert got == [f"Total order value is: {v:.2f}" for v in values]


def test_activity_labels_from_a_lookup(spark):
    from hourstar.operators.labels import with_activity_label

    days = spark.createDataFrame(
        [("Monday", True, "pottery class"), ("\t Sunday\n", False, "long walk")],
        "day_name string, is_weekday boolean, activity string",
    )
    runs = spark.createDataFrame([(1, "monday"), (2, "sunday"), (3, "tuesday")], "run_id bigint, day string")
    got = {r.run_id: r.activity_label for r in with_activity_label(runs, F.col("day"), days).collect()}
    assert got == {1: "weekday_activities.pottery_class", 2: "weekend_activities.long_walk", 3: None}
