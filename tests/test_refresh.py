"""Config-driven star refresh: validation, SQL summaries, a named dataset and repeat runs."""

import uuid

import duckdb

import pytest

from hourstar.plans.config import DEFAULT_CONFIG, StarConfig, SummarySpec, TableSpec
from hourstar.plans.jobs import refresh_star, synthetic_star_refresh
from tests.conftest import data_dir

BY_BRAND_SQL = """
SELECT dim_1.code1 AS dim_1_code1, count(*) AS wide_rows, sum(metric_1) AS total_metric_1
FROM IDENTIFIER(:wide_table)
GROUP BY dim_1.code1
HAVING count(*) >= :min_rows
"""


def test_config_from_mapping_with_sql_summary(spark, scratch):
    with open(f"{scratch}/by_brand.sql", "w") as f:
        f.write(BY_BRAND_SQL)
    dataset = f"hs_cfg_{uuid.uuid4().hex[:8]}"
    conf = {
        "dataset": dataset,
        "wide_table": {"name": "pt_wide"},
        "semantic_tables": [
            {"name": "totals_by_code", "keys": ["code1"]},
            {"name": "totals_by_brand", "query_file": "by_brand.sql", "params": {"min_rows": 1}},
        ],
        "table_conf": [{"name": t.name} for t in DEFAULT_CONFIG.tables],
    }
    config = StarConfig.from_mapping(conf, base_dir=scratch)
    root = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in refresh_star(spark, root, config=config).collect()}
    wide_rows = first["pt_wide"]
    brand = spark.table(f"{dataset}.totals_by_brand")
    assert sum(r.wide_rows for r in brand.collect()) == wide_rows
    before = sorted(map(repr, spark.table(f"{dataset}.pt_wide").collect()))
    second = {r.table_name: r.row_count for r in refresh_star(spark, root, config=config).collect()}
    assert first == second
    assert sorted(map(repr, spark.table(f"{dataset}.pt_wide").collect())) == before


@pytest.mark.parametrize(
    "config",
    [
        StarConfig(tables=(TableSpec("fact_table"),)),
        StarConfig(tables=(TableSpec("fact_table"), TableSpec("fact_table"))),
        StarConfig(tables=(TableSpec("fact"), TableSpec("d")), summaries=(SummarySpec("s"),)),
        StarConfig(tables=(TableSpec("fact"), TableSpec("d")), summaries=(SummarySpec("s", keys=("dim_2.code1",)),)),
        StarConfig(tables=(TableSpec("fact"), TableSpec("bad name")),),
        StarConfig(tables=(TableSpec("fact", n_row=-1), TableSpec("d"))),
    ],
)
def test_invalid_configs_fail_before_writing(spark, config):
    with pytest.raises(ValueError):
        refresh_star(spark, "/nonexistent-landing-root", hour="2026030500", config=config)


def test_synthetic_refresh_is_repeatable(spark):
    root = data_dir("sf0.001")
    a = sorted(map(tuple, synthetic_star_refresh(spark, root).collect()))
    b = sorted(map(tuple, synthetic_star_refresh(spark, root).collect()))
    assert a == b
    counts = dict(a)
    specs = dict(
        duckdb.connect().execute(f"SELECT table_name, n_row FROM read_parquet('{root}/source_specs.parquet')").fetchall()
    )
    for t in ("fact_table", "dimension_1", "dimension_2", "dimension_3"):
        assert counts[t] == specs[t]
