"""Each job against its expected-result SQL, run by DuckDB over the same tables."""

import pytest

from hourstar.plans import audit, dimensions, jobs, orders, profiles, expected_sql, runs, star
from tests.compare import compare, duck
from tests.conftest import data_dir

JOBS = {
    "landing_load_inventory": audit.landing_load_inventory,
    "landing_exact_duplicates": audit.landing_exact_duplicates,
    "reload_differences": audit.reload_differences,
    "hour_completeness": audit.hour_completeness,
    "column_first_seen": audit.column_first_seen,
    "column_profile_by_hour": audit.column_profile_by_hour,
    "metric_range_violations": audit.metric_range_violations,
    "duplicate_dimension_ids": dimensions.duplicate_dimension_ids,
    "latest_dimension_snapshot": dimensions.latest_dimension_snapshot,
    "dimension_validity_history": dimensions.dimension_validity_history,
    "dimension_hourly_changes": dimensions.dimension_hourly_changes,
    "dimension_snapshot_gaps": dimensions.dimension_snapshot_gaps,
    "load_freshness": runs.load_freshness,
    "restart_failed_loads": jobs.restart_failed_loads,
    "run_state_summary": runs.run_state_summary,
    "run_landing_reconciliation": runs.run_landing_reconciliation,
    "hour_key": runs.hour_key_report,
    "query_to_table": runs.runs_by_state_table,
    "day_activity_labels": runs.day_activity_labels,
    "payload_redeliveries": orders.payload_redeliveries,
    "key_skew_profile": profiles.key_skew_profile,
    "code_variants": profiles.code_variants,
    "wide_table_flat_export": star.wide_table_flat_export,
    "semantic_code_1_totals": star.semantic_code_1_totals,
    "semantic_dim_1_code_1_2_totals": star.semantic_dim_1_code_1_2_totals,
    "semantic_dim_2_code_1_totals": star.semantic_dim_2_code_1_totals,
    "count_by_code_hour": star.count_by_code_hour,
    "task_flow_star_counts": star.task_flow_star_counts,
    "totals_history_by_hour": star.totals_history_by_hour,
    "dim_1_code_totals_by_hour": star.dim_1_code_totals_by_hour,
    "dim_2_code_totals_by_hour": star.dim_2_code_totals_by_hour,
    "dim_3_code_totals_by_hour": star.dim_3_code_totals_by_hour,
    "daily_code_totals": star.daily_code_totals,
    "day_type_totals": star.day_type_totals,
    "code_totals_hour_change": star.code_totals_hour_change,
    "totals_reconciliation": star.totals_reconciliation,
    "star_join_loss_by_hour": star.star_join_loss_by_hour,
    "unmatched_fact_keys": star.unmatched_fact_keys,
    "ingest_table_hour": jobs.ingest_table_hour,
    "refresh_star": jobs.refresh_star,
    "backfill_hours": jobs.backfill_hours,
    "warehouse_fact_table": jobs.warehouse_fact_table,
    "build_wide_table": star.build_wide_table,
    "wide_table_all_hours": star.wide_table_all_hours,
    "dimension_code_churn_by_day": dimensions.dimension_code_churn_by_day,
    "dimension_totals_cube": star.dimension_totals_cube,
    "summary_restatements": star.summary_restatements,
    "wide_table_carried_forward": star.wide_table_carried_forward,
}


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_expected_sql(spark, name, folder):
    root = data_dir(folder)
    result = JOBS[name](spark, root)
    cursor = duck(root).execute(getattr(expected_sql, name.upper() + "_SQL"))
    expected_columns = [d[0] for d in cursor.description]
    assert result.columns == expected_columns
    problems = compare(result.collect(), cursor.fetchall())
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_top_codes_match_exact_counts(spark, folder):
    root = data_dir(folder)
    got = profiles.approx_top_codes(spark, root).collect()
    expected = duck(root).execute(expected_sql.TOP_CODES_EXACT_SQL).fetchall()
    assert [r[1] for r in got] == [r[1] for r in expected]
    assert len(got) == min(10, len(expected))
