"""Cumulative summaries against a full computation, with stops between the steps."""

import datetime as dt
from pathlib import Path

from hourstar.plans import cumulative
from hourstar.plans.cumulative import star_totals_to_date
from hourstar.plans.jobs import open_space
from tests.compare import compare, duck
from tests.conftest import data_dir

SQL = Path(cumulative.__file__).with_name("star_totals_to_date.sql").read_text()


def test_totals_to_date_match_all_hours_after_stops(spark):
    root = data_dir("odd")
    space = open_space(spark, "to_date_test")
    star_totals_to_date(spark, root, space, max_steps=2)
    star_totals_to_date(spark, root, space, max_steps=1)
    got = star_totals_to_date(spark, root, space)
    want = duck(root).execute(SQL).fetchall()
    assert compare(got.collect(), want) == []
    assert compare(star_totals_to_date(spark, root, space).collect(), want) == []


def test_a_superseded_load_leaves_no_trace(spark, scratch):
    day = lambda n: dt.datetime(2026, 3, n, 3, tzinfo=dt.timezone.utc)
    metrics = ", ".join(f"metric_{i} double" for i in range(1, 6))
    rows = [
        (1, 1, 1, 1, "gone", float("nan"), 1e300, None, 1.0, 2.0, "2026030500", day(5)),
        (2, 1, 1, 1, "kept", 0.1, float("inf"), None, 1e9, 2.0, "2026030500", day(5)),
        (2, 1, 1, 1, "kept", 0.2, 3.0, None, 0.1, None, "2026030500", day(7)),
        (3, 1, 1, 1, "kept", 0.3, 4.0, None, 0.2, 5.0, "2026030501", day(5)),
        (4, 1, 1, 1, None, float("nan"), 4.0, None, 0.2, 5.0, "2026030501", day(5)),
    ]
    spark.createDataFrame(rows, f"id long, id_1 long, id_2 long, id_3 long, code1 string, {metrics}, partition_time string, loaded_at timestamp").write.parquet(f"{scratch}/fact_table.parquet")
    for k in (1, 2, 3):
        spark.createDataFrame([(1, "a", "b", h, day(5)) for h in ("2026030500", "2026030501")], "id long, code1 string, code2 string, partition_time string, loaded_at timestamp").write.parquet(f"{scratch}/dimension_{k}.parquet")
    got = {r.key_1: tuple(r)[3:] for r in star_totals_to_date(spark, scratch).where("summary = 'semantic_code_1_totals'").collect()}
    assert got["kept"] == (2, 0.5, 7.0, None, 0.3, 5.0)
    assert set(got) == {"kept", None} and str(got[None][1]) == "nan"
