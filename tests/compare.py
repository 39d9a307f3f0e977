"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "fact_table", "dimension_1", "dimension_2", "dimension_3", "order_payloads",
    "day_activities", "load_runs", "source_specs",
)


def duck(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(v))
    if isinstance(v, dict):
        return ("s", tuple(_norm(x) for x in v.values()))
    if hasattr(v, "asDict"):
        return ("s", tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("null",)
    return ("o", str(v))


def _key(row):
    return tuple(repr(x) if x[0] != "f" else ("f", round(x[1], 6)) for x in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if a[0] == "f" and b[0] == "f":
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=abs_)
    if a[0] in ("s", "l") and b[0] == a[0]:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def compare(spark_rows, duck_rows, columns=None) -> list[str]:
    """Return a list of differences (empty when equal)."""
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: str(_key(r)))
    right = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: str(_key(r)))
    problems = []
    if len(left) != len(right):
        problems.append(f"row counts differ: spark {len(left)} duckdb {len(right)}")
    for a, b in zip(left, right):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"spark {a}\n   duckdb {b}")
            if len(problems) > 5:
                break
    return problems
