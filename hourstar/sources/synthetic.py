"""Generated fact- and dimension-shaped tables of any size.

Every value is a hash of (seed, table, column, id), so a table is the same
whatever the number of partitions or workers, and a different seed gives
different values.  Rows are produced by ``spark.range`` on the executors.

Columns, in order: ``id`` (1..n_row), ``id_1..id_{n_id}`` uniform in
1..key_max, ``code1..code{n_code}`` of ten letters from a-z and A-Z, and
``metric_1..metric_{n_metric}`` uniform doubles in [1, 100].
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The alphabet codes are drawn from: the 52 ASCII letters, lower case first.
LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
CODE_LENGTH = 10
_UNIT = 2 ** 53


def _draw(seed: int, table: str, tag: str) -> Column:
    """A non-negative 53-bit hash of (seed, table, tag, id)."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(table), F.lit(tag), F.col("id")), F.lit(_UNIT))


def synthetic_table(
    spark: SparkSession,
    name: str,
    n_row: int = 10,
    n_id: int = 0,
    n_code: int = 2,
    n_metric: int = 3,
    seed: int = 0,
    key_max: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """A generated table named ``name`` (the name is part of the hash)."""
    if min(n_row, n_id, n_code, n_metric) < 0 or key_max < 1:
        raise ValueError("sizes must be non-negative and key_max at least 1")
    base = spark.range(1, n_row + 1, numPartitions=partitions).select(F.col("id").cast("bigint"))
    cols = [F.col("id")]
    for i in range(1, n_id + 1):
        cols.append((F.pmod(_draw(seed, name, f"id_{i}"), F.lit(key_max)) + 1).cast("bigint").alias(f"id_{i}"))
    for i in range(1, n_code + 1):
        letters = [
            F.substring(F.lit(LETTERS), (F.pmod(_draw(seed, name, f"code{i}:{p}"), F.lit(len(LETTERS))) + 1).cast("int"), 1)
            for p in range(CODE_LENGTH)
        ]
        cols.append(F.concat(*letters).alias(f"code{i}"))
    for i in range(1, n_metric + 1):
        unit = _draw(seed, name, f"metric_{i}").cast("double") / F.lit(float(_UNIT - 1))
        cols.append((F.lit(1.0) + F.lit(99.0) * unit).alias(f"metric_{i}"))
    return base.select(*cols)
