"""Incremental jobs reach the same state as their whole-table forms, also after a stop."""

import datetime as dt

from hourstar.plans import dimensions, incremental
from hourstar.plans.common import wide_all_hours
from hourstar.plans.jobs import open_space
from tests.compare import compare
from tests.conftest import data_dir


def test_wide_table_incremental_with_stop_and_resume(spark):
    root = data_dir("odd")
    space = open_space(spark, "test_wide_inc")
    incremental.wide_table_incremental(spark, root, space=space, max_steps=3)
    final = incremental.wide_table_incremental(spark, root, space=space)
    assert not compare(final.collect(), wide_all_hours(spark, root).collect())
    again = incremental.wide_table_incremental(spark, root, space=space)
    assert not compare(again.collect(), final.collect())


def test_dimension_history_incremental_with_stop_and_resume(spark):
    root = data_dir("odd")
    space = open_space(spark, "test_hist_inc")
    incremental.dimension_history_incremental(spark, root, space=space, hours_per_step=7, max_steps=5)
    final = incremental.dimension_history_incremental(spark, root, space=space, hours_per_step=7)
    whole = dimensions.dimension_validity_history(spark, root)
    assert not compare(final.collect(), whole.collect())


def test_dimension_history_single_hours_then_large_steps(spark):
    root = data_dir("sf0.001")
    space = open_space(spark, "test_hist_mixed")
    incremental.dimension_history_incremental(spark, root, space=space, hours_per_step=1, max_steps=12)
    final = incremental.dimension_history_incremental(spark, root, space=space, hours_per_step=48)
    assert not compare(final.collect(), dimensions.dimension_validity_history(spark, root).collect())


def land_load(spark, folder, table, hour, day, code, ids=(1, 2)):
    """Append one load of ``table`` for ``hour``, written on ``day`` of March, to its landing folder."""
    at = dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc)
    rows = [(i, i, i, i, code, code, 1.0, hour, at) for i in ids]
    schema = (
        "id bigint, id_1 bigint, id_2 bigint, id_3 bigint, code1 string, code2 string, metric_1 double, "
        "partition_time string, loaded_at timestamp"
    )
    spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{folder}/{table}.parquet")


def test_wide_table_keeps_newer_loads_when_an_older_one_shows_up_late(spark, scratch):
    hour = "2026030500"
    for table in ("fact_table", "dimension_1", "dimension_2", "dimension_3"):
        land_load(spark, scratch, table, hour, 5, "first")
    land_load(spark, scratch, "fact_table", hour, 8, "second", ids=(1, 2, 2))
    space = open_space(spark, "test_wide_late")
    assert incremental.wide_table_incremental(spark, scratch, space=space).count() == 3
    land_load(spark, scratch, "dimension_2", hour, 6, "late")
    final = incremental.wide_table_incremental(spark, scratch, space=space)
    assert {r.dim_2.code1 for r in final.collect()} == {"late"}
    assert not compare(final.collect(), wide_all_hours(spark, scratch).collect())


def test_dimension_history_replays_reloaded_and_late_hours(spark, scratch):
    hours = ["2026030500", "2026030501", "2026030503", "2026030504"]
    for hour, code in zip(hours, "aabb"):
        land_load(spark, scratch, "dimension_1", hour, 5, code)
    space = open_space(spark, "test_hist_late")
    assert incremental.dimension_history_incremental(spark, scratch, hours_per_step=1, space=space).count() == 4
    progress = spark.table(space.table("history_progress"))
    assert progress.count() == 4

    def check():
        final = incremental.dimension_history_incremental(spark, scratch, hours_per_step=1, space=space)
        assert not compare(final.collect(), dimensions.dimension_validity_history(spark, scratch).collect())
        return spark.table(space.table("history_progress")).count()

    assert check() == 4
    land_load(spark, scratch, "dimension_1", "2026030503", 6, "a", ids=(1, 3))
    assert check() == 6
    land_load(spark, scratch, "dimension_1", "2026030502", 7, "c")
    assert check() == 9
    incremental.dimension_history_incremental(spark, scratch, hours_per_step=1, space=space, max_steps=1)
    assert check() == 9
