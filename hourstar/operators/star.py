"""Star-schema denormalisation: fact rows joined to dimension rows, nested as structs.

A dimension is joined by equality of a fact key column with the dimension's
``id``; the whole dimension row (``id`` included, load columns excluded) becomes
one struct column.  Joins are inner: a fact row with a NULL or unmatched key in
any dimension is dropped, and a dimension id present twice multiplies it.

Join strategy is left to Catalyst and adaptive execution: small dimensions are
broadcast on the planner's size estimate, large ones are sort-merge joined and
skewed fact keys are split at run time.  No broadcast is forced, since real
dimensions can be as large as the fact.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.session import MAX_BROADCAST_ROWS, stored
from hourstar.sources.landing import FACT, HOUR, LOAD_COLUMNS

# Fact rows of an hour that are joined in one task.
PIECE_ROWS = 1_000_000


@dataclass(frozen=True)
class Dimension:
    """A dimension to join: its rows, the fact key column, its own key and the struct name."""

    df: DataFrame
    fact_key: str
    alias: str
    dim_key: str = "id"


def star_dimensions(dims: list[DataFrame]) -> list[Dimension]:
    """Dimension ``k`` (1-based) joins on ``id_k`` and nests as ``dim_k``."""
    return [Dimension(df, f"id_{k}", f"dim_{k}") for k, df in enumerate(dims, start=1)]


def nest(df: DataFrame, alias: str) -> Column:
    """Struct of every data column of ``df`` (load columns excluded)."""
    return F.struct(*[F.col(c) for c in df.columns if c not in LOAD_COLUMNS]).alias(alias)


def star_join(
    fact: DataFrame,
    dims: list[Dimension],
    same_hour: bool = False,
    hot_share: float | None = 0.05,
    salts: int = 16,
    how: str = "inner",
) -> DataFrame:
    """Join ``fact`` to each dimension in order, nesting each dimension row.

    With ``how="left"`` a fact row without a dimension row stays, with a NULL struct.

    With ``same_hour`` both sides carry ``partition_time`` and rows join only
    within the same hour; the fact's ``partition_time`` is kept.

    Keys that hold at least ``hot_share`` of the fact rows (of their hour, with
    ``same_hour``) are found first; None skips this.  Fact rows with such a key are spread
    over ``salts`` join keys by a hash of the row, and the matching dimension
    rows are copied once per salt, so no single task receives a hot key's rows.
    Rows with a NULL key, which a left join keeps, are spread as well.  Other keys
    join unchanged.  The result is the same with or without salting.
    """
    out = fact
    hot = hot_keys(fact, [d.fact_key for d in dims], hot_share, same_hour) if hot_share else {}
    row_hash = F.xxhash64(*[F.col(c) for c in fact.columns])
    one, every = F.lit(0).cast("bigint"), F.sequence(F.lit(0).cast("bigint"), F.lit(salts - 1).cast("bigint"))
    for n, dim in enumerate(dims):
        key, hour, salt, copy = f"__k{n}", f"__h{n}", f"__s{n}", f"__s{n}d"
        cols = [F.col(dim.dim_key).alias(key), nest(dim.df, dim.alias)]
        cond = [F.col(dim.fact_key) == F.col(key)]
        if same_hour:
            cols.append(F.col(HOUR).alias(hour))
            cond.append(F.col(HOUR) == F.col(hour))
        side = dim.df.select(*cols)
        if dim.fact_key in hot or how == "left":
            keys, spread = hot.get(dim.fact_key), F.pmod(row_hash, F.lit(salts))
            unmarked = F.when(F.col(dim.fact_key).isNull(), spread).otherwise(one)
            out = _marked(out, dim.fact_key, HOUR if same_hour else None, keys, salt, spread, unmarked)
            side = _marked(side, key, hour if same_hour else None, keys, copy, every, F.array(one))
            side = side.withColumn(copy, F.explode(copy))
            cond.append(F.col(salt) == F.col(copy))
        out = out.join(side, cond, how).drop(key, hour, salt, copy)
    return out


def hour_sizes(counts: DataFrame) -> dict[str, tuple[int, int]]:
    """Fact rows and dimension rows per hour, from ``table_name, partition_time, row_count`` of the star tables."""
    sizes = {}
    for r in counts.select("table_name", HOUR, "row_count").collect():
        fact, dims = sizes.get(r[HOUR], (0, 0))
        sizes[r[HOUR]] = (fact + r["row_count"], dims) if r["table_name"] == FACT else (fact, dims + r["row_count"])
    return sizes


def star_join_by_hour(fact: DataFrame, dims: list[Dimension], sizes: dict[str, tuple[int, int]]) -> DataFrame:
    """The inner :func:`star_join` within each hour, laid out by hour for writing.

    Rows of an hour are brought together before they are joined, so only the
    narrow fact rows are shuffled, once, and never the wide ones.  ``sizes`` tells
    about how many fact and dimension rows each hour has.  Hours of more than
    ``PIECE_ROWS`` fact rows are cut into pieces by a hash of the row, which also
    spreads hot keys, and each piece gets a copy of the hour's dimension rows.
    Where these copies would outnumber the fact rows, the joins shuffle by key instead.

    Write the result with ``load_partitions(..., keep_layout=True)``.
    """
    pieces = {hour: math.ceil(rows / PIECE_ROWS) for hour, (rows, _) in sizes.items() if rows > PIECE_ROWS}
    if sum(pieces[h] * sizes[h][1] for h in pieces) > sum(rows for rows, _ in sizes.values()):
        return star_join(fact, dims, same_hour=True).hint("rebalance", HOUR)
    number = F.coalesce(F.from_json(F.lit(json.dumps(pieces)), "map<string,int>")[F.col(HOUR)], F.lit(1))
    out = fact.withColumn("__piece", F.pmod(F.xxhash64(*fact.columns), number).cast("int")).repartition(HOUR, "__piece")
    for dim in dims:
        side = dim.df.select(
            F.col(HOUR).alias("__hour"), F.explode(F.sequence(F.lit(0), number - 1)).alias("__copy"),
            F.col(dim.dim_key).alias("__key"), nest(dim.df, dim.alias)).repartition("__hour", "__copy")
        same = (F.col(HOUR) == F.col("__hour")) & (F.col("__piece") == F.col("__copy")) & (F.col(dim.fact_key) == F.col("__key"))
        out = out.join(side, same).drop("__hour", "__copy", "__key")
    return out.drop("__piece")


def _marked(df: DataFrame, key: str, hour: str | None, hot: DataFrame | None, name: str, if_hot: Column, otherwise: Column) -> DataFrame:
    """``df`` with column ``name``: ``if_hot`` where ``key`` is hot (in its hour), else ``otherwise``."""
    if hot is None:
        return df.withColumn(name, otherwise)
    same = F.col(key) == F.col("__hot_key")
    if hour:
        same = same & (F.col(hour) == F.col("__hot_hour"))
    marked = df.join(hot, same, "left")
    return marked.withColumn(name, F.when(F.col("__hot_key").isNotNull(), if_hot).otherwise(otherwise)).drop("__hot_key", "__hot_hour")


def hot_keys(fact: DataFrame, columns: list[str], min_share: float, by_hour: bool) -> dict[str, DataFrame]:
    """Per key column, the keys that hold at least ``min_share`` of the fact rows, or of those of their hour.

    All rows of all hours
    are counted, in one pass that aggregates before its shuffle, so a key that is
    hot only in a quiet hour is found too.  An hour has at most ``1 / min_share``
    such keys per column.  Columns without hot keys are left out.  The keys are marked
    for broadcast unless there are more than ``MAX_BROADCAST_ROWS``.
    """
    types = {f.name: f.dataType for f in fact.schema.fields}
    hour = F.col(HOUR) if by_hour else F.lit("")
    # Adding 0.0 turns -0.0 into 0.0, which joins treat as equal.
    plain = {c: F.col(c) + F.lit(0.0) if types[c].typeName() in ("double", "float") else F.col(c) for c in columns}
    keys = F.array(*[F.struct(F.lit(c).alias("name"), plain[c].cast("string").alias("value")) for c in columns])
    counted = (
        fact.select(hour.alias("hour"), F.explode(keys).alias("key"))
        .groupBy("hour", "key.name", "key.value").agg(F.count(F.lit(1)).alias("n"))
    )
    sizes = counted.groupBy("hour").agg((F.sum("n") / len(columns)).alias("size"))
    found = (
        counted.join(F.broadcast(sizes), "hour")  # one row per hour
        .where(F.col("value").isNotNull() & (F.col("n") >= F.col("size") * min_share))
        .select("name", "hour", "value")
    )
    listed = found.limit(MAX_BROADCAST_ROWS + 1).collect()
    hot = {}
    if len(listed) > MAX_BROADCAST_ROWS:
        found = stored(found, "hot-keys")
        for c in columns:
            of_column = found.where(F.col("name") == c)
            hot[c] = of_column.select(F.col("hour").alias("__hot_hour"), F.col("value").cast(types[c]).alias("__hot_key"))
        return hot
    for c in columns:
        rows = [{"hour": r["hour"], "value": r["value"]} for r in listed if r["name"] == c]
        if rows:
            values = F.from_json(F.lit(json.dumps(rows)), "array<struct<hour string, value string>>")
            frame = fact.sparkSession.range(0, 1, 1, 1).select(F.inline(values))
            hot[c] = F.broadcast(frame.select(F.col("hour").alias("__hot_hour"), F.col("value").cast(types[c]).alias("__hot_key")))
    return hot


def flatten(df: DataFrame, structs: list[str]) -> DataFrame:
    """Lift every field ``f`` of each struct column ``s`` to a column ``s_f``."""
    cols = []
    for c in df.columns:
        if c in structs:
            fields = df.schema[c].dataType.fieldNames()
            cols += [F.col(f"{c}.{f}").alias(f"{c}_{f}") for f in fields]
        else:
            cols.append(F.col(c))
    return df.select(*cols)
