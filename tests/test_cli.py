"""The command line runs named jobs."""

import json

from hourstar.__main__ import job_table, main, read_config
from tests.conftest import data_dir


def test_job_table_holds_the_main_jobs():
    jobs = job_table()
    for name in ("refresh_star", "backfill_hours", "totals_history_by_hour", "order_value_report", "load_freshness"):
        assert name in jobs


def test_run_a_job_to_parquet(spark, scratch):
    root = data_dir("sf0.001")
    out = f"{scratch}/counts"
    assert main(["count_by_code_hour", root, "--hour", "2026030812", "--out", out]) == 0
    got = spark.read.parquet(out)
    assert got.columns == ["code1", "row_count"] and got.count() > 0


def test_configuration_file(scratch):
    conf = {
        "dataset": "sales",
        "table_conf": [{"name": "fact_table"}, {"name": "shops"}],
        "semantic_tables": [{"name": "totals", "keys": ["dim_1.code1"]}],
    }
    with open(f"{scratch}/star.json", "w") as f:
        json.dump(conf, f)
    config = read_config(f"{scratch}/star.json")
    assert [t.name for t in config.tables] == ["fact_table", "shops"] and config.dataset == "sales"
