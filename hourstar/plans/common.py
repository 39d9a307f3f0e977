"""Shared inputs of the jobs: landing tables, current loads and the default hour."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.operators.star import hour_sizes, star_dimensions, star_join, star_join_by_hour
from hourstar.session import small_frame
from hourstar.sources.landing import (
    DIMENSIONS,
    FACT,
    HOUR,
    LOADED_AT,
    STAR_TABLES,
    current_rows,
    current_rows_at,
    data_columns,
    load_keys,
    read_table,
)


def landing(spark: SparkSession, root: str, table: str) -> DataFrame:
    return read_table(spark, root, table)


def current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Current rows (latest load per hour) of a landing table, copies kept."""
    return current_rows(landing(spark, root, table))


def current_at(spark: SparkSession, root: str, table: str, hour: str) -> DataFrame:
    """Current rows of one hour of a landing table."""
    return current_rows_at(landing(spark, root, table), hour)


class StarLoads:
    """Every load of the star tables under a landing root, computed once per job.

    One job scans the hour and load-time columns of all tables and keeps one row
    per load (``table_name, partition_time, loaded_at, row_count``), fetched as a
    local frame when within the broadcast bound, so key tables derived from it
    are broadcast without further jobs.  Current rows
    of any table, among all loads or a subset of them and for any set of hours,
    are then found without scanning the load columns again.
    """

    def __init__(self, spark: SparkSession, root: str, tables=STAR_TABLES):
        self.spark, self.root, self.tables = spark, root, tuple(tables)
        parts = [
            load_keys(landing(spark, root, t)).select(F.lit(t).alias("table_name"), HOUR, LOADED_AT, "row_count")
            for t in self.tables
        ]
        index = reduce(DataFrame.unionByName, parts)
        local = small_frame(index)
        self.small = local is not None
        self.loads = local if local is not None else index

    def hours(self, table: str) -> list[str]:
        """The hours for which ``table`` has loads."""
        rows = self.loads.where(F.col("table_name") == table).select(HOUR).distinct().collect()
        return sorted(r[HOUR] for r in rows if r[HOUR] is not None)

    def sizes(self, hours: list[str] | None = None) -> dict[str, tuple[int, int]]:
        """Per hour, the rows of its largest fact load, and those of its largest dimension loads together."""
        loads = self.loads if hours is None else self.loads.where(F.col(HOUR).isin(hours))
        return hour_sizes(loads.groupBy("table_name", HOUR).agg(F.max("row_count").alias("row_count")))

    def current(self, table: str, among: DataFrame | None = None, hours: list[str] | None = None) -> DataFrame:
        """Current rows of ``table``: per hour, the latest load (``among`` these rows of the load index)."""
        loads = (self.loads if among is None else among).where(F.col("table_name") == table)
        rows = landing(self.spark, self.root, table)
        if hours is not None:
            loads = loads.where(F.col(HOUR).isin(hours))
            rows = rows.where(F.col(HOUR).isin(hours))
        keys = loads.groupBy(HOUR).agg(F.max(LOADED_AT).alias(LOADED_AT))
        # A subset of the size-checked load index.
        keys = F.broadcast(keys) if self.small else keys
        return rows.join(keys, [HOUR, LOADED_AT], "left_semi")


def star_hours(spark: SparkSession, root: str) -> DataFrame:
    """Hours present in each star table: ``table_name, partition_time``."""
    parts = [
        landing(spark, root, t).select(F.lit(t).alias("table_name"), HOUR).distinct()
        for t in STAR_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def default_hour(spark: SparkSession, root: str) -> str:
    """The latest hour for which all four star tables have landing rows.

    Jobs that take an hour use it when none is given, as a refresh of the most
    recent complete hour would.  Falls back to the latest fact hour.
    """
    hours = star_hours(spark, root)
    ready = (
        hours.groupBy(HOUR)
        .agg(F.count_distinct("table_name").alias("n"))
        .where(F.col("n") == len(STAR_TABLES))
        .agg(F.max(HOUR).alias("h"))
        .first()
    )
    if ready is not None and ready["h"] is not None:
        return ready["h"]
    latest = landing(spark, root, FACT).agg(F.max(HOUR).alias("h")).first()
    if latest is None or latest["h"] is None:
        raise ValueError(f"no fact hours under {root}")
    return latest["h"]


def wide_at(spark: SparkSession, root: str, hour: str) -> DataFrame:
    """The wide table of one hour: current fact rows joined to same-hour dimensions."""
    fact = current_at(spark, root, FACT, hour)
    fact = fact.select(*data_columns(fact))
    dims = [current_at(spark, root, d, hour) for d in DIMENSIONS]
    return star_join(fact, star_dimensions(dims))


def wide_for_hours(
    star: StarLoads, hours: list[str] | None = None, among: DataFrame | None = None, by_hour: bool = False
) -> DataFrame:
    """The wide table of ``hours`` (default: all), with ``partition_time`` first.

    Joins the current loads of each hour, or the latest ``among`` these rows of the load index.
    With ``by_hour`` the rows are laid out by hour, to be written with ``keep_layout``.
    """
    fact = star.current(FACT, among=among, hours=hours).drop(LOADED_AT)
    dims = [star.current(d, among=among, hours=hours) for d in DIMENSIONS]
    if by_hour:
        wide = star_join_by_hour(fact, star_dimensions(dims), star.sizes(hours))
    else:
        wide = star_join(fact, star_dimensions(dims), same_hour=True)
    return wide.select(HOUR, *[c for c in wide.columns if c != HOUR])


def wide_all_hours(spark: SparkSession, root: str, loads: StarLoads | None = None) -> DataFrame:
    """The wide table of every fact hour, with ``partition_time`` first."""
    return wide_for_hours(loads or StarLoads(spark, root))
