"""Configuration of a star refresh: tables in order, wide table and summary tables.

The first table is the fact; every other table is a dimension, joined on
``id_k = dim_k.id`` in order.  Each summary groups the wide table by a list of
columns (nested dimension fields such as ``dim_1.code1`` are lifted to
``dim_1_code1``) and sums the fact metrics.  The configuration is validated
before any table is written.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass, field
from pathlib import Path

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


@dataclass(frozen=True)
class TableSpec:
    """A source table; the counts describe generated tables (see :mod:`hourstar.sources.synthetic`)."""

    name: str
    n_row: int = 10
    n_id: int = 0
    n_code: int = 2
    n_metric: int = 3
    key_max: int = 10


@dataclass(frozen=True)
class SummarySpec:
    """A summary table: its name and either grouping columns (with the summed
    fact metrics) or a SQL text run over the wide table.

    SQL refers to the wide table as ``IDENTIFIER(:wide_table)``; ``params`` are
    bound as further named parameters.
    """

    name: str
    keys: tuple[str, ...] = ()
    metrics: tuple[str, ...] = tuple(f"metric_{i}" for i in range(1, 6))
    sql: str | None = None
    params: tuple[tuple[str, object], ...] = ()


@dataclass(frozen=True)
class StarConfig:
    tables: tuple[TableSpec, ...]
    wide_table: str = "wide_table"
    summaries: tuple[SummarySpec, ...] = field(default_factory=tuple)
    dataset: str | None = None

    @classmethod
    def from_mapping(cls, conf: dict, base_dir: str | None = None) -> StarConfig:
        """Build a configuration from a mapping such as a parsed YAML file::

            dataset: sales
            wide_table: {name: wide_table}
            semantic_tables:
              - {name: totals_by_code, keys: [code1]}
              - {name: totals_by_brand, query_file: by_brand.sql, params: {min_total: 10}}
            table_conf:
              - {name: fact_table, n_row: 50, n_id: 3, n_code: 3, n_metric: 5}
              - {name: dimension_1, n_row: 10, n_code: 2, n_metric: 3}

        ``query_file`` paths are read relative to ``base_dir``.  The result is validated.
        """
        wide = conf.get("wide_table", "wide_table")
        wide_name = wide.get("name", "wide_table") if isinstance(wide, dict) else str(wide)
        summaries = []
        for s in conf.get("semantic_tables", []):
            sql = s.get("sql")
            if s.get("query_file"):
                path = Path(base_dir or ".") / s["query_file"]
                sql = path.read_text()
            params = tuple(sorted((s.get("params") or {}).items()))
            summaries.append(SummarySpec(
                name=s["name"], keys=tuple(s.get("keys", ())), sql=sql, params=params,
                metrics=tuple(s.get("metrics", SummarySpec.metrics)),
            ))
        tables = tuple(
            TableSpec(
                name=t["name"], n_row=int(t.get("n_row", 10)), n_id=int(t.get("n_id", 0)),
                n_code=int(t.get("n_code", 2)), n_metric=int(t.get("n_metric", 3)),
                key_max=int(t.get("key_max", 10)),
            )
            for t in conf.get("table_conf", [])
        )
        return cls(tables=tables, wide_table=wide_name, summaries=tuple(summaries),
                   dataset=conf.get("dataset")).validate()

    @property
    def fact(self) -> TableSpec:
        return self.tables[0]

    @property
    def dimensions(self) -> tuple[TableSpec, ...]:
        return self.tables[1:]

    def validate(self) -> StarConfig:
        """Raise ``ValueError`` on a configuration that cannot run; returns ``self``."""
        if len(self.tables) < 2:
            raise ValueError("a star needs a fact table and at least one dimension")
        names = [t.name for t in self.tables] + [self.wide_table] + [s.name for s in self.summaries]
        if self.dataset is not None and not _NAME.match(self.dataset):
            raise ValueError(f"not a valid dataset name: {self.dataset!r}")
        for n in names:
            if not _NAME.match(n):
                raise ValueError(f"not a valid table name: {n!r}")
        if len(set(names)) != len(names):
            raise ValueError(f"table names repeat: {names}")
        for t in self.tables:
            if min(t.n_row, t.n_id, t.n_code, t.n_metric) < 0 or t.key_max < 1:
                raise ValueError(f"negative size or key range in {t}")
        structs = {f"dim_{k}" for k in range(1, len(self.tables))}
        for s in self.summaries:
            if bool(s.keys) == bool(s.sql):
                raise ValueError(f"summary {s.name} needs either grouping columns or SQL, not both")
            for key in s.keys:
                head = key.split(".")[0]
                if "." in key and head not in structs:
                    raise ValueError(f"summary {s.name} groups by unknown dimension {head}")
        return self


def read_config(file: str | Path) -> StarConfig:
    """The star configuration in a JSON file or, where PyYAML is installed, a YAML file."""
    path = Path(file)
    if path.suffix in (".yaml", ".yml"):
        import yaml

        conf = yaml.safe_load(path.read_text())
    else:
        conf = json.loads(path.read_text())
    return StarConfig.from_mapping(conf, base_dir=str(path.parent))


DEFAULT_CONFIG = StarConfig(
    tables=(
        TableSpec("fact_table", n_row=50, n_id=3, n_code=3, n_metric=5),
        TableSpec("dimension_1", n_row=10, n_id=0, n_code=2, n_metric=3),
        TableSpec("dimension_2", n_row=10, n_id=0, n_code=1, n_metric=4),
        TableSpec("dimension_3", n_row=10, n_id=0, n_code=1, n_metric=5),
    ),
    wide_table="wide_table",
    summaries=(
        SummarySpec("semantic_code_1_totals", ("code1",)),
        SummarySpec("semantic_dim_1_code_1_totals", ("dim_1.code1", "dim_1.code2")),
        SummarySpec("semantic_dim_2_code_1_2_totals", ("dim_2.code1",)),
    ),
)
