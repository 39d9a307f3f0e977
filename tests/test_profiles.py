"""Approximate profiles against exact answers computed with DuckDB."""

import math

import pytest

from hourstar.plans import profiles
from tests.compare import duck
from tests.conftest import data_dir

CURRENT = """
WITH cur AS (SELECT * FROM fact_table QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY partition_time))
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_distinct_codes_within_five_percent(spark, folder):
    root = data_dir(folder)
    exact = dict(
        (r[0], (r[1], r[2])) for r in duck(root).execute(
            CURRENT + "SELECT partition_time, count(*), count(DISTINCT code3) FROM cur GROUP BY 1"
        ).fetchall()
    )
    got = profiles.approx_distinct_codes_by_hour(spark, root).collect()
    assert {r.partition_time for r in got} == set(exact)
    for r in got:
        rows, distinct = exact[r.partition_time]
        assert r.row_count == rows
        assert abs(r.approx_distinct_code3 - distinct) <= 0.05 * distinct


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_quantiles_within_one_percent_of_rank(spark, folder):
    root = data_dir(folder)
    values = {}
    for code, v in duck(root).execute(CURRENT + "SELECT code1, metric_1 FROM cur WHERE metric_1 IS NOT NULL AND NOT isnan(metric_1)").fetchall():
        values.setdefault(code, []).append(v)
    got = {r.code1: r for r in profiles.approx_metric_quantiles_by_code(spark, root).collect()}
    for code, r in got.items():
        vs = sorted(values.get(code, []))
        assert r.n == len(vs)
        if not vs:
            assert r.p50 is None and r.p90 is None
            continue
        slack = max(1, math.ceil(0.01 * len(vs)))
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, x in enumerate(vs, start=1) if x == value]
            assert ranks, (code, value)
            assert min(abs(k - q * len(vs)) for k in ranks) <= slack + 1
