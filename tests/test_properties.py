"""Laws: hour keys round-trip, summaries conserve the wide table's totals."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hourstar.functions.calendar import hour_key, hour_start, parse_hour_key
from hourstar.plans import star
from tests.conftest import data_dir

instants = st.datetimes(
    min_value=dt.datetime(1971, 1, 1), max_value=dt.datetime(2099, 12, 31), timezones=st.just(dt.timezone.utc)
)


@settings(max_examples=5, deadline=None)
@given(st.lists(instants, min_size=1, max_size=50))
def test_hour_keys_round_trip(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ts timestamp")
    out = df.select(
        hour_key(F.col("ts")).alias("k"),
        hour_key(parse_hour_key(hour_key(F.col("ts")))).alias("k2"),
        (parse_hour_key(hour_key(F.col("ts"))) == hour_start(F.col("ts"))).alias("same"),
    ).collect()
    for v, r in zip(values, out):
        assert r.k == v.astimezone(dt.timezone.utc).strftime("%Y%m%d%H")
        assert r.k2 == r.k and r.same


def test_summaries_conserve_wide_totals(spark):
    rows = {r.source: r for r in star.totals_reconciliation(spark, data_dir("odd")).collect()}
    wide = rows["wide_table"]
    for name in ("code_1_totals", "dim_1_totals", "dim_2_totals"):
        for i in range(1, 6):
            a, b = getattr(rows[name], f"sum_metric_{i}"), getattr(wide, f"sum_metric_{i}")
            if b is None or math.isnan(b):
                assert a is None or math.isnan(a) or b is None
            else:
                assert math.isclose(a, b, rel_tol=1e-9)
