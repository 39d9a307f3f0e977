"""Streaming loads: newer loads replace hours, older ones are ignored, restarts resume."""

import datetime as dt
import uuid

from hourstar.streaming.landing import hour_code_totals, start_landing_load
from hourstar.streaming.orders import start_order_totals

SCHEMA = "id bigint, code1 string, metric_1 double, metric_2 double, metric_3 double, metric_4 double, " \
         "metric_5 double, partition_time string, loaded_at timestamp"


def t(h):
    return dt.datetime(2026, 3, 5, h, tzinfo=dt.timezone.utc)


def load(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/inbox/{name}")


def run(spark, folder, target, transform=None):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{folder}/inbox/*/*.parquet")
    q = start_landing_load(stream, "fact_table", target, target + "_ledger", f"{folder}/ckpt", transform)
    q.awaitTermination()


def test_reloads_replace_and_late_old_loads_are_ignored(spark, scratch):
    db = f"hs_stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    target = f"{db}.fact"
    m = (1.0, 1.0, 1.0, 1.0, 1.0)
    load(spark, scratch, "a", [(1, "a", *m, "H0", t(1)), (2, "a", *m, "H0", t(1)), (3, "b", *m, "H1", t(2))])
    run(spark, scratch, target)
    # A reload of H0 arrives, then a stale load of H1 older than the one applied.
    load(spark, scratch, "b", [(9, "z", *m, "H0", t(5))])
    load(spark, scratch, "c", [(7, "y", *m, "H1", t(0)), (8, "y", *m, "H1", t(0))])
    run(spark, scratch, target)
    got = sorted((r.partition_time, r.id) for r in spark.table(target).collect())
    assert got == [("H0", 9), ("H1", 3)]
    run(spark, scratch, target)
    assert sorted((r.partition_time, r.id) for r in spark.table(target).collect()) == got


def test_a_load_split_over_batches_arrives_whole(spark, scratch):
    db = f"hs_stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    target = f"{db}.fact"
    m = (1.0, 1.0, 1.0, 1.0, 1.0)
    load(spark, scratch, "a", [(1, "a", *m, "H0", t(1))])
    load(spark, scratch, "b", [(2, "a", *m, "H0", t(1))])
    run(spark, scratch, target)
    load(spark, scratch, "c", [(3, "a", *m, "H0", t(1))])
    run(spark, scratch, target)
    assert sorted(r.id for r in spark.table(target).collect()) == [1, 2, 3]


def test_hourly_totals_follow_the_current_load(spark, scratch):
    db = f"hs_stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    target = f"{db}.totals"
    load(spark, scratch, "a", [(1, "a", 1.0, 1.0, 1.0, 1.0, 1.0, "H0", t(1)), (2, "a", 2.0, None, 1.0, 1.0, 1.0, "H0", t(1))])
    load(spark, scratch, "b", [(1, "a", 5.0, None, 1.0, 1.0, 1.0, "H0", t(3)), (2, None, 2.0, None, 1.0, 1.0, 1.0, "H0", t(3))])
    run(spark, scratch, target, hour_code_totals)
    got = {r.code1: (r.row_count, r.total_metric_1, r.total_metric_2) for r in spark.table(target).collect()}
    assert got == {"a": (1, 5.0, None), None: (1, 2.0, None)}


def test_order_stream_counts_redeliveries_once(spark, scratch):
    schema = "payload_id bigint, received_at timestamp, source string, payload string"
    # Made-up order messages; message 1 is redelivered a day later, message 3 is malformed.
    first = [(1, t(1), "s", '{"1": 2.5}'), (2, t(1), "s", '{"2": 1, "3": 1}'), (3, t(2), "s", '{"x"')]
    later = [(1, t(23), "s", '{"1": 2.5}'), (4, t(2), "s", "{}")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/in/a")
    spark.createDataFrame(later, schema).coalesce(1).write.parquet(f"{scratch}/in/b")
    db = f"hs_stream_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/*/*.parquet")
    for q in start_order_totals(stream, f"{db}.totals", f"{scratch}/quarantine", f"{scratch}/ckpt"):
        q.awaitTermination()
    got = {r.hour_key: (r.payloads, r.orders, r.total_order_value) for r in spark.table(f"{db}.totals").collect()}
    assert got == {"2026030501": (2, 3, 4.5), "2026030502": (1, 0, 0.0)}
    bad = spark.read.parquet(f"{scratch}/quarantine").collect()
    assert [(r.payload_id, r.reason) for r in bad] == [(3, "malformed")]
