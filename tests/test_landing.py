"""Current loads follow the landing folder as loads arrive, within one session."""

import datetime as dt

from hourstar.plans.common import current


def t(h):
    return dt.datetime(2026, 3, 5, h, tzinfo=dt.timezone.utc)


SCHEMA = "id bigint, metric_1 double, partition_time string, loaded_at timestamp"


def test_a_reload_replaces_its_hour_on_the_next_call(spark, scratch):
    table = f"{scratch}/fact_table.parquet"
    spark.createDataFrame([(1, 1.0, "H0", t(1)), (1, 1.0, "H0", t(1)), (2, 2.0, "H1", t(2))], SCHEMA) \
        .write.mode("append").parquet(table)
    first = sorted((r.partition_time, r.id) for r in current(spark, scratch, "fact_table").collect())
    assert first == [("H0", 1), ("H0", 1), ("H1", 2)]
    spark.createDataFrame([(3, 3.0, "H0", t(9))], SCHEMA).write.mode("append").parquet(table)
    second = sorted((r.partition_time, r.id) for r in current(spark, scratch, "fact_table").collect())
    assert second == [("H0", 3), ("H1", 2)]
