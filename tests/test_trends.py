"""Rolling profiles and lasting shifts against exact answers, and sessions of order feeds."""

import datetime as dt
import uuid
from pathlib import Path

from pyspark.sql import functions as F

from hourstar.plans import rolling, shifts
from hourstar.plans.jobs import open_space
from hourstar.streaming.orders import start_feed_sessions
from tests.compare import compare, duck
from tests.conftest import data_dir

EXACT_PROFILE = """
WITH current AS (FROM fact_table QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time)),
hours AS (SELECT DISTINCT partition_time AS h, strptime(partition_time, '%Y%m%d%H') AS ends FROM current)
SELECT h, count(*), count(metric_1) FILTER (NOT isnan(metric_1)), count(DISTINCT code3), list_sort(list(metric_1) FILTER (NOT isnan(metric_1)))
FROM hours JOIN current ON strptime(partition_time, '%Y%m%d%H') BETWEEN ends - INTERVAL 23 HOUR AND ends GROUP BY h
"""


def near_rank(value, ordered, share):
    allowed, want = max(1, 0.01 * len(ordered)), share * len(ordered)
    low, high = sum(x < value for x in ordered) + 1, sum(x <= value for x in ordered)
    return value in ordered and low - allowed <= want <= high + allowed


def test_rolling_profile_is_close_to_exact_answers(spark):
    root = data_dir("odd")
    space = open_space(spark, "rolling_test")
    got = {r.partition_time: r for r in rolling.rolling_day_profile(spark, root, space).collect()}
    want = duck(root).execute(EXACT_PROFILE).fetchall()
    assert len(got) == len(want)
    for hour, rows, values, codes, ordered in want:
        r = got[hour]
        assert (r.row_count, r.metric_1_values) == (rows, values)
        assert abs(r.approx_distinct_code3 - codes) <= max(1, 0.05 * codes)
        assert near_rank(r.p50, ordered, 0.5) and near_rank(r.p90, ordered, 0.9)
    files = lambda: {r[0] for r in spark.table(space.table("hour_profiles")).select("_metadata.file_path").distinct().collect()}
    before = files()
    rolling.rolling_day_profile(spark, root, space)
    assert files() == before


def test_share_shifts_match_all_splits(spark):
    root = data_dir("sf0.001")
    sql = Path(shifts.__file__).with_name("code_share_shifts.sql").read_text()
    assert compare(shifts.code_share_shifts(spark, root).collect(), duck(root).execute(sql).fetchall()) == []


def test_a_code_that_disappears_shifts_at_the_first_hour_without_it(spark):
    rows = [(f"{h:010d}", "old" if h < 30 else None, 5.0) for h in range(60)] + [(f"{h:010d}", "steady", 5.0) for h in range(60)]
    got = {r.code1: tuple(r)[1:] for r in shifts.share_shifts(spark.createDataFrame(rows, "partition_time string, code1 string, total_metric_1 double")).collect()}
    assert got == {"old": ("0000000030", 0.5, 0.0), None: ("0000000030", 0.0, 0.5)}


def test_feed_sessions_across_batches_and_a_restart(spark, scratch):
    at = lambda minutes: dt.datetime(2026, 3, 5, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minutes)
    schema = "payload_id bigint, received_at timestamp, source string, payload string"
    # Made-up order messages; message 1 is redelivered, message 3 is malformed.
    batches = [[(1, at(0), "a", '{"1": 2.5}'), (2, at(30), "a", None), (9, at(0), "b", "{}")], [(3, at(61), "a", '{"x"'), (1, at(0), "a", '{"1": 2.5}')], [(4, at(91), "a", '{"7": 1}')]]
    db = f"hs_sessions_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/in/{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/*.parquet")
        start_feed_sessions(stream, f"{db}.sessions", f"{scratch}/ckpt").awaitTermination()
    columns = ["source", F.unix_micros("session_start") / 60e6 - at(0).timestamp() / 60, F.unix_micros("session_end") / 60e6 - at(0).timestamp() / 60, "messages", "valid_messages", "total_order_value"]
    got = sorted(tuple(r) for r in spark.table(f"{db}.sessions").select(*columns).collect())
    assert got == [("a", 0, 30, 2, 1, 2.5), ("a", 61, 91, 2, 1, 1.0), ("b", 0, 0, 1, 1, 0.0)]
