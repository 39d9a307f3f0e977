"""Order-message jobs against a plain-Python statement of the same rules."""

import json
import math

import duckdb
import pytest

from hourstar.functions.payloads import judged_payloads
from hourstar.plans import orders
from tests.conftest import data_dir


def judge(payload):
    """(reason, {order_id: amount}) by the validity rules, using Python's json."""
    if payload is None:
        return "null", None
    try:
        obj = json.loads(payload.strip(), parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    for v in obj.values():
        if isinstance(v, bool) or not isinstance(v, (int, float)):
            return "non_numeric_amount", None
    return None, {k: float(v) for k, v in obj.items()}


def messages(root):
    con = duckdb.connect()
    rows = con.execute(
        f"SELECT payload_id, any_value(received_at), any_value(source), any_value(payload) "
        f"FROM read_parquet('{root}/order_payloads.parquet') GROUP BY 1"
    ).fetchall()
    return {r[0]: (r[1], r[2], r[3]) for r in rows}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_report_entries_and_quarantine(spark, folder):
    root = data_dir(folder)
    expected = {pid: judge(m[2]) for pid, m in messages(root).items()}

    report = {r.payload_id: r for r in orders.order_value_report(spark, root).collect()}
    valid = {pid: e for pid, (reason, e) in expected.items() if reason is None}
    assert set(report) == set(valid)
    for pid, entries in valid.items():
        total = sum(entries.values())
        got = report[pid]
        assert got.n_orders == len(entries)
        assert math.isclose(got.total_order_value, total, rel_tol=1e-12, abs_tol=1e-9)
        assert got.message == f"Total order value is: {got.total_order_value:.2f}"

    got_entries = {(r.payload_id, r.order_id): r.amount for r in orders.order_entries(spark, root).collect()}
    want_entries = {(pid, k): v for pid, e in valid.items() for k, v in e.items()}
    assert got_entries == want_entries

    quarantined = {r.payload_id: r.reason for r in orders.order_payload_quarantine(spark, root).collect()}
    assert quarantined == {pid: reason for pid, (reason, _) in expected.items() if reason is not None}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_totals_by_source_and_hour(spark, folder):
    root = data_dir(folder)
    msgs = messages(root)
    by_source, by_hour = {}, {}
    for pid, (received, source, payload) in msgs.items():
        reason, entries = judge(payload)
        s = by_source.setdefault(source, [0, 0, 0.0])
        s[0] += 1
        if reason is not None:
            s[1] += 1
            continue
        s[2] += sum(entries.values())
        key = received.astimezone(__import__("datetime").timezone.utc).strftime("%Y%m%d%H")
        h = by_hour.setdefault(key, [0, 0, 0.0])
        h[0] += 1
        h[1] += len(entries)
        h[2] += sum(entries.values())
    got = {r.source: r for r in orders.order_value_by_source(spark, root).collect()}
    assert set(got) == set(by_source)
    for k, (n, bad, total) in by_source.items():
        assert (got[k].messages, got[k].invalid) == (n, bad)
        assert math.isclose(got[k].total_order_value, total, rel_tol=1e-9)
    hours = {r.hour_key: r for r in orders.order_totals_by_hour(spark, root).collect()}
    assert set(hours) == set(by_hour)
    for k, (n, o, total) in by_hour.items():
        assert (hours[k].payloads, hours[k].orders) == (n, o)
        assert math.isclose(hours[k].total_order_value, total, rel_tol=1e-9)


def test_odd_payload_shapes(spark):
    # Made-up payloads covering each rule.
    rows = [
        (1, '{"77": 12.5, "78": 0.75, "80": 100}'),
        (2, "  {}  "),
        (3, '{"a": 1, "a": 2.5}'),
        (4, '{"a": "1.5"}'),
        (5, '{"a": 1, "a": "x"}'),
        (6, '{"a": "x", "a": 3}'),
        (7, '{"a": 1'),
        (8, "[1, 2]"),
        (9, None),
        (10, '{"a": null}'),
        (11, '{"a": true}'),
        (12, '{" A ": 2}'),
        (13, '{"a": 0.125}'),
        (14, '{"a": -2.675}'),
        (15, "7"),
        (16, '{"a": 1} x'),
        (17, '{"a": 1}{"b": 2}'),
        (18, '{"a": 1}, {"b": 2}'),
        (19, '\t{"a": 1}\n'),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, payload string")
    got = {r.payload_id: r.judged for r in judged_payloads(spark, df).collect()}
    assert got[1].total_order_value == pytest.approx(113.25) and got[1].n_orders == 3
    assert got[2].reason is None and got[2].total_order_value == 0.0 and got[2].n_orders == 0
    assert got[3].reason is None and got[3].total_order_value == 2.5 and got[3].n_orders == 1
    assert got[4].reason == "non_numeric_amount"
    assert got[5].reason == "non_numeric_amount"
    assert got[6].reason is None and got[6].total_order_value == 3.0
    assert got[7].reason == "malformed"
    assert got[8].reason == "malformed"
    assert got[9].reason == "null"
    assert got[10].reason == "non_numeric_amount"
    assert got[11].reason == "non_numeric_amount"
    assert got[12].entries[0].order_id == " A "
    assert all(got[i].reason == "malformed" for i in (15, 16, 17, 18)) and got[19].reason is None
    for pid, (reason, entries) in {pid: judge(p) for pid, p in rows}.items():
        assert got[pid].reason == reason, pid


def test_unique_messages_keeps_one_row_per_id(spark):
    from hourstar.plans.orders import unique_messages

    # Made-up deliveries: id 2 arrives three times, id 3 twice.
    rows = [(1, "a"), (2, "b"), (2, "b"), (2, "b"), (3, None), (3, None), (4, "{}")]
    df = spark.createDataFrame(rows, "payload_id bigint, payload string")
    got = sorted((r.payload_id, r.payload) for r in unique_messages(df).collect())
    assert got == [(1, "a"), (2, "b"), (3, None), (4, "{}")]
