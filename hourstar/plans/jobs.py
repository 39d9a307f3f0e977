"""Ingestion jobs: one table for one hour, a whole star for one hour, and backfills.

An ingest takes a table's current landing rows for an hour, replaces the hour's
landing folder with them as Parquet, and loads that folder into the hour's
warehouse partition by column name.  Every step replaces rather than appends,
so a job can be repeated or resumed after a stop and leaves the same state.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourstar.operators.runs import unfinished_pairs
from hourstar.operators.star import star_dimensions, star_join
from hourstar.operators.summaries import totals
from hourstar.plans.common import StarLoads, current, current_at, default_hour, landing
from hourstar.plans.config import DEFAULT_CONFIG, StarConfig, read_config
from hourstar.session import new_space, work_dir
from hourstar.sources.landing import HOUR, LOADED_AT, STAR_TABLES, land, lies_by_hour, read_landing
from hourstar.sources.synthetic import synthetic_table
from hourstar.sources.warehouse import (
    SchemaChangeError,
    load_partition,
    load_partitions,
    query_to_table,
    replace_table,
    table_exists,
)


@dataclass(frozen=True)
class Space:
    """Where a run writes: a database and the folder holding its landing data."""

    database: str
    folder: str

    @property
    def landing_root(self) -> str:
        return f"{self.folder}/landing"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"


def open_space(spark: SparkSession, label: str) -> Space:
    """A new database in a new folder of the session's work folder."""
    database, folder = new_space(spark, label)
    return Space(database, folder)


def named_space(spark: SparkSession, database: str, folder: str | None = None) -> Space:
    """A named database, created in ``folder`` (default: under the work folder) if missing."""
    folder = folder or f"{work_dir(spark)}/{database}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    location = spark.sql(f"DESCRIBE DATABASE {database}").where(F.col("info_name") == "Location").first()
    base = location["info_value"].rstrip("/") if location else f"{folder}/warehouse"
    return Space(database, base[: -len("/warehouse")] if base.endswith("/warehouse") else base)


def ingest_table(spark: SparkSession, rows: DataFrame, space: Space, table: str, hour: str) -> DataFrame:
    """Land ``rows`` for ``table`` at ``hour`` and load them into the warehouse partition.

    ``rows`` holds the hour's data columns (load columns are ignored).  The type
    check runs before the landing folder or the table is touched.  Returns the
    warehouse partition.
    """
    data = rows.drop(HOUR, LOADED_AT)
    target = space.table(table)
    if table_exists(spark, target):
        _check_types(spark, target, data.schema)
    land(data, space.landing_root, table, hour)
    landed = read_landing(spark, space.landing_root, table, hour)
    load_partition(spark, landed, target, hour)
    return spark.table(target).where(F.col(HOUR) == hour)


def _check_types(spark: SparkSession, table: str, incoming: StructType) -> None:
    have = {f.name.lower(): f.dataType for f in spark.table(table).schema.fields}
    for f in incoming.fields:
        if f.name.lower() in have and have[f.name.lower()] != f.dataType:
            raise SchemaChangeError(
                f"column {f.name} of {table} is {have[f.name.lower()].simpleString()}, "
                f"load brings {f.dataType.simpleString()}"
            )


def ingest_table_hour(
    spark: SparkSession, root: str, table: str = "fact_table", hour: str | None = None, space: Space | None = None
) -> DataFrame:
    """Take ``table``'s current landing rows of ``hour`` into its warehouse partition."""
    hour = hour or default_hour(spark, root)
    space = space or open_space(spark, "ingest")
    return ingest_table(spark, current_at(spark, root, table, hour), space, table, hour)


def _wide_from_warehouse(spark: SparkSession, space: Space, config: StarConfig, hour: str) -> DataFrame:
    def part(name):
        return spark.table(space.table(name)).where(F.col(HOUR) == hour).drop(HOUR)

    fact = part(config.fact.name)
    return star_join(fact, star_dimensions([part(d.name) for d in config.dimensions]))


def _counts(spark: SparkSession, names_and_frames) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in names_and_frames]
    return reduce(DataFrame.unionByName, parts)


def refresh_from_sources(
    spark: SparkSession, sources: dict[str, DataFrame], space: Space, hour: str, config: StarConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Ingest every configured table for ``hour``, rebuild the wide table, then every summary.

    ``sources`` maps each configured table name to its rows for the hour.
    Returns ``table_name, row_count`` per written object.
    """
    config.validate()
    missing = [t.name for t in config.tables if t.name not in sources]
    if missing:
        raise ValueError(f"no source rows for {missing}")
    for t in config.tables:
        ingest_table(spark, sources[t.name], space, t.name, hour)
    wide_name = space.table(config.wide_table)
    replace_table(_wide_from_warehouse(spark, space, config, hour), wide_name)
    wide = spark.table(wide_name)
    for s in config.summaries:
        if s.sql:
            query_to_table(spark, space.table(s.name), sql=s.sql, params={"wide_table": wide_name, **dict(s.params)})
        else:
            replace_table(totals(wide, s.keys, s.metrics), space.table(s.name))
    written = [(t.name, spark.table(space.table(t.name)).where(F.col(HOUR) == hour)) for t in config.tables]
    written.append((config.wide_table, wide))
    written += [(s.name, spark.table(space.table(s.name))) for s in config.summaries]
    return _counts(spark, written)


def refresh_star(
    spark: SparkSession, root: str, hour: str | None = None, config: StarConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Refresh the star for ``hour`` from the landing logs under ``root``."""
    config.validate()
    hour = hour or default_hour(spark, root)
    space = named_space(spark, config.dataset) if config.dataset else open_space(spark, "refresh")
    sources = {t.name: current_at(spark, root, t.name, hour) for t in config.tables}
    return refresh_from_sources(spark, sources, space, hour, config)


def configured_star_run(
    spark: SparkSession, root: str, hours: list[str] | None = None, config: StarConfig | None = None, space: Space | None = None
) -> DataFrame:
    """Refresh a configured star for one hour after another, and report every table it names.

    ``hours`` are by default the last two of the fact table.  ``config`` (default:
    the file ``star.yaml`` beside this module) names the database, the tables and
    the summaries.  Source tables keep every hour; the wide table and the
    summaries are replaced each time.  Returns rows and the sum of ``metric_1``
    per table, of source tables over the hours of this run.
    """
    config = config or read_config(Path(__file__).with_name("star.yaml"))
    if space is None:
        # An existing database keeps its folder; a new one never meets files of an earlier session.
        name = config.dataset or "star"
        space = named_space(spark, name, f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}")
    if hours is None:
        latest = landing(spark, root, config.fact.name).select(HOUR).distinct().orderBy(F.col(HOUR).desc()).limit(2)
        hours = sorted(r[HOUR] for r in latest.collect())
    for hour in hours:
        sources = {t.name: current_at(spark, root, t.name, hour) for t in config.tables}
        refresh_from_sources(spark, sources, space, hour, config)
    tables = [(t.name, spark.table(space.table(t.name)).where(F.col(HOUR).isin(hours)), "metric_1") for t in config.tables]
    tables.append((config.wide_table, spark.table(space.table(config.wide_table)), "metric_1"))
    tables += [(s.name, spark.table(space.table(s.name)), "total_metric_1") for s in config.summaries]
    return reduce(DataFrame.unionByName, [
        rows.agg(F.count(F.lit(1)).alias("row_count"), F.sum(metric).alias("metric_1_sum"))
        .select(F.lit(name).alias("table_name"), "row_count", "metric_1_sum")
        for name, rows, metric in tables
    ])


def backfill_table(
    spark: SparkSession,
    root: str,
    table: str,
    space: Space,
    first: str | None = None,
    last: str | None = None,
    loads: StarLoads | None = None,
) -> str:
    """Load every hour of ``table`` in [first, last] that has rows, in one job.

    The current rows of all hours replace their warehouse partitions with one
    dynamic partition overwrite; hours outside the range or without rows are
    untouched.  Re-running, or running again after a stop, gives the same state.
    Rows are gathered by hour before the write, unless the landing table already
    lies in one folder per hour, so an hour gets a few well-sized files.
    """
    rows = loads.current(table) if loads else current(spark, root, table)
    if first:
        rows = rows.where(F.col(HOUR) >= first)
    if last:
        rows = rows.where(F.col(HOUR) <= last)
    target = space.table(table)
    by_hour = lies_by_hour(landing(spark, root, table))
    load_partitions(spark, rows.drop(LOADED_AT), target, rebalance=not by_hour)
    return target


def backfill_hours(
    spark: SparkSession,
    root: str,
    first: str | None = None,
    last: str | None = None,
    tables: tuple[str, ...] = STAR_TABLES,
    space: Space | None = None,
) -> DataFrame:
    """Backfill all star tables over [first, last] (default: every hour).

    Returns per table and hour with warehouse rows: ``row_count`` and ``metric_1_sum``.
    """
    space = space or open_space(spark, "backfill")
    loads = StarLoads(spark, root, tables)
    parts = []
    for t in tables:
        target = backfill_table(spark, root, t, space, first, last, loads)
        parts.append(
            spark.table(target).groupBy(HOUR).agg(
                F.count(F.lit(1)).alias("row_count"), F.sum("metric_1").alias("metric_1_sum")
            ).select(F.lit(t).alias("table_name"), HOUR, "row_count", "metric_1_sum")
        )
    return reduce(DataFrame.unionByName, parts)


def warehouse_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The hour-partitioned warehouse fact table after every hour is loaded."""
    space = open_space(spark, "warehouse_fact")
    return spark.table(backfill_table(spark, root, "fact_table", space))


def synthetic_source(spark: SparkSession, root: str, table: str = "fact_table", seed: int = 42) -> DataFrame:
    """A generated table built from the row of ``source_specs`` named ``table``."""
    specs = landing(spark, root, "source_specs").where(F.col("table_name") == table).limit(2).collect()
    if len(specs) != 1:
        raise ValueError(f"expected one source spec named {table}, found {len(specs)}")
    s = specs[0]
    return synthetic_table(spark, table, s["n_row"], s["n_id"], s["n_code"], s["n_metric"], seed, s["key_max"])


def synthetic_fact_table(spark: SparkSession, root: str) -> DataFrame:
    """The generated ``fact_table`` of the source specs, seed 42."""
    return synthetic_source(spark, root, "fact_table", 42)


def synthetic_star_refresh(
    spark: SparkSession, root: str, hour: str = "2026030500", seed: int = 42, config: StarConfig | None = None
) -> DataFrame:
    """The star refresh for ``hour`` with every table generated from its source spec."""
    names = [t.name for t in (config or DEFAULT_CONFIG).tables]
    specs = {
        r["table_name"]: r
        for r in landing(spark, root, "source_specs").where(F.col("table_name").isin(names)).collect()
    }
    missing = [n for n in names if n not in specs]
    if missing:
        raise ValueError(f"no source spec for {missing}")
    from hourstar.plans.config import TableSpec

    config = StarConfig(
        tables=tuple(
            TableSpec(n, specs[n]["n_row"], specs[n]["n_id"], specs[n]["n_code"], specs[n]["n_metric"], specs[n]["key_max"])
            for n in names
        ),
        wide_table=DEFAULT_CONFIG.wide_table,
        summaries=DEFAULT_CONFIG.summaries,
    ).validate()
    sources = {
        t.name: synthetic_table(spark, t.name, t.n_row, t.n_id, t.n_code, t.n_metric, seed, t.key_max)
        for t in config.tables
    }
    return refresh_from_sources(spark, sources, open_space(spark, "synthetic_refresh"), hour, config)


def _rerun_loads(spark: SparkSession, root: str, listed: DataFrame, space: Space) -> list[DataFrame]:
    """Reload the listed ``table_name, partition_time`` pairs from their current landing rows.

    One job per table; hours that are not listed keep their files, and a listed
    hour without landing rows is emptied.  Returns rows now loaded per table and hour.
    """
    pairs = listed.where(F.col("table_name").isin(list(STAR_TABLES))).select("table_name", HOUR).dropna().collect()
    loaded = []
    for table in sorted({p["table_name"] for p in pairs}):
        hours = [p[HOUR] for p in pairs if p["table_name"] == table]
        rows = current(spark, root, table).where(F.col(HOUR).isin(hours)).drop(LOADED_AT)
        target = space.table(table)
        load_partitions(spark, rows, target, rebalance=True, hours=hours)
        loaded.append(
            spark.table(target).where(F.col(HOUR).isin(hours)).groupBy(HOUR)
            .agg(F.count(F.lit(1)).alias("rows_loaded")).select(F.lit(table).alias("table_name"), HOUR, "rows_loaded")
        )
    return loaded


def restart_failed_loads(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Rerun the table hours whose latest run did not succeed, and list them.

    The listed hours of ``space`` (default: a new one) are reloaded from their
    current landing rows; hours whose latest run succeeded are untouched.
    """
    listed = unfinished_pairs(landing(spark, root, "load_runs"))
    _rerun_loads(spark, root, listed, space or open_space(spark, "restart"))
    return listed


def restart_unfinished_loads(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Rerun the table hours whose latest run did not succeed, and report the rows now loaded.

    Does what :func:`restart_failed_loads` does for the star tables, and returns
    each pair with the rows in its warehouse partition.
    """
    listed = unfinished_pairs(landing(spark, root, "load_runs")).where(F.col("table_name").isin(list(STAR_TABLES)))
    loaded = _rerun_loads(spark, root, listed, space or open_space(spark, "restart"))
    result = listed.select("table_name", HOUR, "last_state", "last_run_id")
    if not loaded:
        return result.withColumn("rows_loaded", F.lit(0).cast("bigint"))
    counts = reduce(DataFrame.unionByName, loaded)
    return result.join(counts, ["table_name", HOUR], "left").select(
        "table_name", HOUR, "last_state", "last_run_id", F.coalesce("rows_loaded", F.lit(0)).alias("rows_loaded")
    )
