"""Physical plans: hour filters reach the scan, nested fields are pruned, no Python in the plans."""

import pytest

from hourstar.plans import audit, dimensions, orders, profiles, runs, star
from hourstar.operators.summaries import totals
from hourstar.plans.common import wide_at
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hour_filter_and_current_load_filter_reach_the_scan(spark):
    root = data_dir("sf0.001")
    text = plan(wide_at(spark, root, "2026030812"))
    assert "EqualTo(partition_time,2026030812)" in text
    assert "SortMergeJoin" not in text or "Exchange hashpartitioning(id_1" not in text


def test_summary_reads_only_needed_dimension_fields(spark):
    root = data_dir("sf0.001")
    df = totals(wide_at(spark, root, "2026030812"), ["dim_1.code1"])
    scans = [s for s in plan(df).split("FileScan parquet") if "dimension_1.parquet" in s]
    assert scans and all("metric_3" not in s.split("ReadSchema:")[-1][:300] for s in scans)


@pytest.mark.parametrize(
    "job",
    [
        star.totals_history_by_hour, star.star_join_loss_by_hour, audit.reload_differences,
        dimensions.dimension_hourly_changes, runs.day_activity_labels, profiles.key_skew_profile,
        orders.order_entries, orders.order_totals_by_hour,
    ],
)
def test_no_python_evaluation(spark, job):
    text = plan(job(spark, data_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text
