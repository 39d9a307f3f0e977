"""Session-level helpers: the shared work folder and size-checked broadcasts."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

# Largest number of rows of a key or lookup table that is broadcast to every
# executor.  Larger tables are joined with a shuffle instead.
MAX_BROADCAST_ROWS = 200_000


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder for written tables and stream checkpoints.

    This is the cluster's ``spark.checkpoint.dir``, or ``spark.sql.warehouse.dir``
    where none is set; executors share both.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def new_space(spark: SparkSession, label: str) -> tuple[str, str]:
    """Create a uniquely named database located in a new folder of the work dir.

    Returns ``(database, folder)``.  Each call gets its own folder so that runs
    never overwrite each other's tables; the folder is left in place because
    DataFrames returned over its tables are lazy.
    """
    token = uuid.uuid4().hex[:12]
    folder = f"{work_dir(spark)}/hourstar-{label}-{token}"
    database = f"hs_{label}_{token}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{folder}/warehouse'")
    return database, folder


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Run a block with these session settings, then restore those from before."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder of the work dir and read back.

    It is computed once, and the optimizer picks joins with it by its true size.
    """
    path = f"{work_dir(df.sparkSession)}/hourstar-{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after checking it holds at most ``max_rows`` rows.

    Used for key tables whose size follows the number of hours or loads, not the
    number of data rows.  One job fetches at most ``max_rows + 1`` rows; within
    the bound they are rebuilt as a local frame and broadcast, so the key table
    is computed once and nothing stays cached in the session.  Beyond the bound
    the frame is returned unmarked and the join shuffles.
    """
    local = small_frame(df, max_rows)
    return F.broadcast(local) if local is not None else df


def small_frame(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame | None:
    """``df`` computed once and rebuilt as a local frame, or None if it has more
    than ``max_rows`` rows.  Timestamps travel as epoch microseconds, so no time
    zone conversion can move them."""
    stamps = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampType)]
    plain = df.select(*[F.unix_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in df.columns])
    rows = plain.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    local = df.sparkSession.createDataFrame(rows, plain.schema)
    return local.select(*[F.timestamp_micros(F.col(c)).alias(c) if c in stamps else F.col(c) for c in df.columns])
