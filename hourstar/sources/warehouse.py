"""Hour-partitioned warehouse tables and whole-table replacement.

Warehouse tables are catalog Parquet tables partitioned by ``partition_time``
(a string hour key).  Loads are by column name; a load may add columns (earlier
hours read them as NULL) and may bring NULLs anywhere, but a column whose type
changes is rejected before anything is written.

One hour is replaced with a static partition spec, which also empties the hour
when the load is empty.  Many hours are replaced in one job with a dynamic
partition overwrite, set as a table option so the session's mode is untouched.
"""

from __future__ import annotations

import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hourstar.session import configured
from hourstar.sources.landing import HOUR, LOAD_COLUMNS

JOIN_AS_LAID_OUT = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Many small partitions, which Spark combines, hold even numbers of hours.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
}


class SchemaChangeError(ValueError):
    """A load changes the type of an existing column."""


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_hour_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create ``table`` partitioned by hour if it does not exist."""
    cols = ", ".join(
        f"{_quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name != HOUR
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, {HOUR} string) USING parquet "
        f"PARTITIONED BY ({HOUR}) OPTIONS ('partitionOverwriteMode' = 'dynamic')"
    )


def evolve_schema(spark: SparkSession, table: str, incoming: StructType) -> list[str]:
    """Check types and add new columns of ``incoming`` to ``table``; returns the added names.

    Raises :class:`SchemaChangeError` before any change if a shared column's type differs.
    """
    current = {f.name.lower(): f for f in spark.table(table).schema.fields}
    added = []
    for f in incoming.fields:
        if f.name == HOUR:
            continue
        have = current.get(f.name.lower())
        if have is None:
            added.append(f)
        elif have.dataType != f.dataType:
            raise SchemaChangeError(
                f"column {f.name} of {table} is {have.dataType.simpleString()}, "
                f"load brings {f.dataType.simpleString()}"
            )
    if added:
        cols = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    return [f.name for f in added]


def _aligned(spark: SparkSession, table: str, df: DataFrame, with_hour: bool) -> DataFrame:
    """``df`` projected onto the table's columns by name in any letter case, missing ones as typed NULLs."""
    have = {c.lower(): c for c in df.columns}
    cols = []
    for f in spark.table(table).schema.fields:
        if f.name == HOUR and not with_hour:
            continue
        cols.append(F.col(_quote(have[f.name.lower()])).alias(f.name) if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def _prepare(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    data = df.drop(*[c for c in LOAD_COLUMNS if c != HOUR])
    if table_exists(spark, table):
        evolve_schema(spark, table, data.schema)
    else:
        create_hour_table(spark, table, data.schema)
    return data


def load_partition(spark: SparkSession, df: DataFrame, table: str, hour: str) -> None:
    """Truncate and load exactly hour ``hour`` of ``table`` from ``df``, by column name.

    Creates the table if missing.  ``loaded_at`` and ``partition_time`` columns of
    ``df`` are ignored; the hour comes from the argument.  Other hours are untouched.
    """
    data = _prepare(spark, df.drop(HOUR), table)
    view = f"hs_load_{uuid.uuid4().hex}"
    aligned = _aligned(spark, table, data, with_hour=False)
    session = aligned.sparkSession
    aligned.createOrReplaceTempView(view)
    try:
        session.sql(
            f"INSERT OVERWRITE TABLE {table} PARTITION ({HOUR} = '{_checked_hour(hour)}') "
            f"SELECT * FROM {view}"
        )
    finally:
        session.catalog.dropTempView(view)


def load_partitions(
    spark: SparkSession, df: DataFrame, table: str, rebalance: bool = False, hours: list[str] | None = None, keep_layout: bool = False
) -> None:
    """Replace every hour present in ``df`` (by its ``partition_time``) in one job.

    Hours absent from ``df`` are untouched, except that those listed in ``hours``
    are emptied first, so a listed hour never keeps old rows.  Creates and evolves the table as
    :func:`load_partition` does.  With ``rebalance`` the rows are first shuffled
    by hour into partitions of the advisory size (large hours split, small ones
    combined), so each hour gets a few well-sized files even when the rows
    arrive clustered by something else, such as a join key.  With ``keep_layout``
    the joins in ``df`` work on rows that it has brought together by hour, instead
    of shuffling them again by all join keys.
    """
    data = _prepare(spark, df, table)
    if hours:
        listed = ", ".join(f"PARTITION ({HOUR} = '{_checked_hour(h)}')" for h in hours)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {listed}")
    if rebalance:
        data = data.hint("rebalance", HOUR)
    view = f"hs_load_{uuid.uuid4().hex}"
    aligned = _aligned(spark, table, data, with_hour=True)
    session = aligned.sparkSession
    aligned.createOrReplaceTempView(view)
    try:
        with configured(session, JOIN_AS_LAID_OUT if keep_layout else {}):
            session.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({HOUR}) SELECT * FROM {view}")
    finally:
        session.catalog.dropTempView(view)


def _checked_hour(hour: str) -> str:
    if not (isinstance(hour, str) and len(hour) == 10 and hour.isdigit()):
        raise ValueError(f"not an hour key (YYYYMMDDHH): {hour!r}")
    month, day, hh = int(hour[4:6]), int(hour[6:8]), int(hour[8:10])
    if not (1 <= month <= 12 and 1 <= day <= 31 and hh <= 23):
        raise ValueError(f"not an hour key (YYYYMMDDHH): {hour!r}")
    return hour


def replace_table(df: DataFrame, table: str) -> None:
    """Replace the whole of ``table`` (data and schema) with ``df``."""
    df.write.mode("overwrite").format("parquet").saveAsTable(table)


def store_part(df: DataFrame, table: str, part: str, number: int) -> None:
    """Keep ``df`` in ``table`` as the rows with this ``number`` in column ``part``, in place of those of an earlier try."""
    rows = df.withColumn(part, F.lit(number).cast("bigint"))
    if table_exists(df.sparkSession, table):
        rows.write.insertInto(table, overwrite=True)
    else:
        # As a table option, the mode makes every later insert replace its own part only.
        rows.write.option("partitionOverwriteMode", "dynamic").partitionBy(part).format("parquet").saveAsTable(table)


def query_to_table(
    spark: SparkSession,
    table: str,
    sql: str | None = None,
    sql_file: str | None = None,
    params: dict | None = None,
) -> DataFrame:
    """Run parameterised SQL and replace ``table`` with its result.

    The SQL comes from ``sql_file`` if given, else from ``sql``; ``params`` are
    bound as named parameters (``:name``; table names through ``IDENTIFIER(:name)``).
    Returns the stored table.
    """
    if sql_file is not None:
        text = Path(sql_file).read_text()
    elif sql is not None:
        text = sql
    else:
        raise ValueError("query_to_table needs sql or sql_file")
    result = spark.sql(text, args=params or None)
    replace_table(result, table)
    return spark.table(table)
