"""Overdue loads and run matches over streams that arrive in parts and are restarted."""

import datetime as dt
import uuid

from hourstar.sources.landing import HOUR, LOADED_AT
from hourstar.streaming.loads import late_loads, run_load_matches, start_late_load_alarms, start_run_log

SCHEMA = f"{HOUR} string, {LOADED_AT} timestamp"


def at(hour, minute=0):
    return dt.datetime(2026, 3, 5, hour, minute, tzinfo=dt.timezone.utc)


def test_late_loads_and_run_matches_after_a_restart(spark, scratch):
    db = f"hs_watch_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    hour = "2026030500 2026030501 2026030502".split()
    # Table a: in time, late and reloaded, and in time again, split over two batches.  Table b: nothing for the second hour.
    parts = [
        {"a": [(hour[0], at(1, 30)), (hour[0], at(1, 30))], "b": [(hour[0], at(1, 31))]},
        {"a": [(hour[1], at(2, 40)), (hour[2], at(3, 5))], "b": []},
        {"a": [(hour[1], at(5)), (hour[2], at(3, 5))], "b": [(hour[2], at(3, 10))]},
    ]
    raised = []
    for i, part in enumerate(parts):
        for table, rows in part.items():
            spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{scratch}/in/{table}/{i}")
        streams = {t: spark.readStream.schema(SCHEMA).parquet(f"{scratch}/in/{t}/*/*.parquet") for t in ("a", "b")}
        start_late_load_alarms(streams, f"{db}.loads", f"{db}.alarms", f"{scratch}/ckpt").awaitTermination()
        raised.append(sorted((r.table_name, r[HOUR]) for r in spark.table(f"{db}.alarms").collect()))
    late = late_loads(spark.table(f"{db}.loads"), ["a", "b"]).selectExpr("table_name", HOUR, "date_format(due_at, 'HH:mm') AS due", "date_format(arrived_at, 'HH:mm') AS came")
    assert sorted(map(tuple, late.collect())) == [("a", hour[1], "02:30", "02:40"), ("b", hour[0], "01:30", "01:31"), ("b", hour[1], "02:30", None)]
    assert raised[1] == raised[2] == [("a", hour[1]), ("b", hour[0]), ("b", hour[1])]

    runs = [(1, "a", hour[0], at(1), at(1, 30), "success"), (2, "a", hour[2], at(3), None, "running"), (3, "a", hour[1], at(2), at(6), "failed"), (4, "c", hour[0], at(1), at(2), "success")]
    schema = f"run_id long, table_name string, {HOUR} string, start_date timestamp, end_date timestamp, state string"
    spark.createDataFrame(runs, schema).write.parquet(f"{scratch}/runs")
    for _ in range(2):
        start_run_log(spark.readStream.schema(schema).parquet(f"{scratch}/runs"), f"{db}.runs", f"{scratch}/ckpt-runs").awaitTermination()
    got = run_load_matches(spark.table(f"{db}.runs"), spark.table(f"{db}.loads")).selectExpr("table_name", HOUR, "run_id", f"date_format({LOADED_AT}, 'HH:mm') AS t", "loaded_rows")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        ("a", hour[0], 1, "01:30", 2), ("a", hour[1], 3, "02:40", 1), ("a", hour[1], 3, "05:00", 1), ("a", hour[2], 2, None, None), ("a", hour[2], None, "03:05", 2),
        ("b", hour[0], None, "01:31", 1), ("b", hour[2], None, "03:10", 1), ("c", hour[0], 4, None, None)], key=str)
