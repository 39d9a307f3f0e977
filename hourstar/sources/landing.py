"""Landing data: append-only logs of hourly loads, and hour folders.

A landing log holds every load of a table: each row carries the hour it was
loaded for (``partition_time``, a ``YYYYMMDDHH`` key) and the time the load was
written (``loaded_at``).  An hour may be loaded more than once; the load with the
greatest ``loaded_at`` is the current one and replaces all earlier loads.
"""

from __future__ import annotations

import posixpath
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from hourstar.session import bounded_broadcast

HOUR = "partition_time"
LOADED_AT = "loaded_at"
LOAD_COLUMNS = (HOUR, LOADED_AT)

FACT = "fact_table"
DIMENSIONS = ("dimension_1", "dimension_2", "dimension_3")
STAR_TABLES = (FACT, *DIMENSIONS)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under a landing root: ``<root>/<name>.parquet``, a
    Parquet file or a folder, possibly partitioned as ``partition_time=<H>/``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` of a landing root.

    The schemas of all files are merged, so a column added by later files reads
    as NULL in earlier ones.  When the table is a folder partitioned by hour
    (``partition_time=<H>/``), the hour stays a string key (Spark would infer a
    number) and hour filters prune whole folders.
    """
    path = table_path(root, name)
    df = spark.read.option("mergeSchema", "true").parquet(path)
    if HOUR in df.columns and not isinstance(df.schema[HOUR].dataType, StringType):
        fields = [StructField(HOUR, StringType()) if f.name == HOUR else f for f in df.schema.fields]
        df = spark.read.schema(StructType(fields)).parquet(path)
    return df


def lies_by_hour(landing: DataFrame) -> bool:
    """Whether the files of a landing table lie in one folder per hour."""
    row = landing.select("_metadata.file_path").first()
    return row is not None and f"/{HOUR}=" in row["file_path"]


def data_columns(df: DataFrame) -> list[str]:
    """Columns of a landing frame other than the hour and load time."""
    return [c for c in df.columns if c not in LOAD_COLUMNS]


def load_keys(landing: DataFrame) -> DataFrame:
    """One row per load: ``partition_time, loaded_at, row_count``."""
    return landing.groupBy(HOUR, LOADED_AT).agg(F.count(F.lit(1)).alias("row_count"))


def current_loads(landing: DataFrame) -> DataFrame:
    """One row per hour with the ``loaded_at`` of its current (latest) load."""
    return landing.groupBy(HOUR).agg(F.max(LOADED_AT).alias(LOADED_AT))


def current_rows(landing: DataFrame) -> DataFrame:
    """Rows of the current load of every hour; exact copies are kept.

    The hour/load key table has one row per hour, so it is broadcast after a
    size check and the landing rows are filtered in place without a shuffle.
    """
    keys = bounded_broadcast(current_loads(landing))
    return landing.join(keys, [HOUR, LOADED_AT], "left_semi")


def current_rows_at(landing: DataFrame, hour: str) -> DataFrame:
    """Rows of the current load of one hour; the hour filter reaches the scan."""
    at_hour = landing.where(F.col(HOUR) == F.lit(hour))
    latest = at_hour.agg(F.max(LOADED_AT).alias(LOADED_AT))
    # A global aggregate has exactly one row, so broadcasting it is always safe.
    return at_hour.join(F.broadcast(latest), [LOADED_AT], "left_semi")


def land(df: DataFrame, root: str, table: str, hour: str) -> str:
    """Write ``df`` as the landing folder of ``table`` at ``hour``, replacing it.

    Other hours are untouched.  Writing an empty frame empties the hour.  A source
    that reads from the target folder is rejected, since overwriting a path the
    same plan reads would lose it.
    """
    target = f"{root.rstrip('/')}/{table}/{HOUR}={hour}"
    inside = _location(target) + "/"
    for path in df.inputFiles():
        if _location(path).startswith(inside):
            raise ValueError(f"source reads from the landing folder it would replace: {target}")
    df.select(*data_columns(df)).write.mode("overwrite").parquet(target)
    return target


def _location(path: str) -> str:
    """A path or URI as ``scheme://host/normalised/path``; plain paths are local files."""
    parsed = urlparse(path)
    scheme = parsed.scheme or "file"
    return f"{scheme}://{parsed.netloc}{posixpath.normpath(parsed.path or '/')}"


def read_landing(spark: SparkSession, root: str, table: str, hour: str) -> DataFrame:
    """Read every Parquet file landed for ``table`` at ``hour``; the hour is not a column."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}/{HOUR}={hour}")
