"""Mixing sources to target weights with exact word budgets.

Every document gets a hash-random key.  Within its source the keys are split
into equal ranges, the ranges are summed, and running totals over the ranges
plus running totals inside each range give every document its place on the
source's line of words.  The budget cuts that line at an exact word; a budget
above the source's size goes round the line again (further epochs).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourstar.llm.common import stored

WORD = r"[^\x20\x09-\x0D]+"
RANGE_ROWS = 2000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int, total: float | None = None) -> DataFrame:
    """Targets of words per source from ``source, source_size, n_docs``.

    Sources in code-point order (null last) take the ``weights`` in turn and
    share ``total`` words (default: all there are) in proportion.  No target
    passes ``max_epochs`` times its source's size; the excess is shared again
    by weight among the others until none is above.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    capped_first = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = capped_first.rowsBetween(Window.unboundedPreceding, -1)
    sized = (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1))
        .withColumn("cap", F.col("source_size").cast("double") * max_epochs)
        .withColumn("words", F.lit(float(total)) if total is not None else F.sum("source_size").over(everything).cast("double"))
    )
    # Going up by cap per weight, a source is capped if an even share of what the capped ones leave would pass its cap.
    level = (F.col("words") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    capped = sized.withColumn("capped", F.col("cap") < level * F.col("weight"))
    left = F.col("words") - F.sum(F.when(F.col("capped"), F.col("cap")).otherwise(0.0)).over(everything)
    shares = F.sum(F.when(F.col("capped"), 0.0).otherwise(F.col("weight"))).over(everything)
    return capped.withColumn("target", F.when(F.col("capped"), F.col("cap")).otherwise(left * F.col("weight") / shares)).select(
        "source", "source_size", "n_docs", F.least("target", "cap").alias("target"))


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, total: float | None = None, seed: int = 0,
) -> DataFrame:
    """How many words the mix takes of every document, repeats counted.

    Each source gives exactly its target, rounded to whole words.  The document
    at the cut gives only its leading words.  A document's key depends on its
    id, size and ``seed``, so reruns agree; documents that tie in all of them
    are interchangeable.  Null texts have size 0 and give nothing; null is a
    source of its own.  An empty table gives no rows; other columns are ignored.

    Returns ``id_col``, ``size``, ``source_size``, ``target``, ``taken``,
    ``text_key`` (64-bit hash of the text).
    """
    sized = stored(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), F.xxhash64(text_col).alias("text_key"))
        .withColumn("key", F.xxhash64("id", "size", F.lit(seed))),
        "sized-documents",
    )
    sources = stored(
        source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")), weights, max_epochs, total),
        "source-targets",
    ).withColumnRenamed("source", "of_source")
    # Range r of n holds the keys of the r-th part of the 64-bit line.
    n_ranges = F.ceil(F.col("n_docs") / RANGE_ROWS)
    share = F.col("key") / F.lit(2.0**64) + 0.5
    placed = sized.join(sources, F.col("source").eqNullSafe(F.col("of_source"))).withColumn(
        "range", F.least(F.floor(share * n_ranges), n_ranges - 1))
    along = Window.partitionBy("of_source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(
        placed.groupBy("of_source", "range").agg(F.sum("size").alias("range_size"))
        .select("of_source", "range", F.coalesce(F.sum("range_size").over(along), F.lit(0)).alias("range_start")),
        "range-starts",
    ).select(F.col("of_source").alias("start_source"), F.col("range").alias("start_range"), "range_start")
    inside = Window.partitionBy("of_source", "range").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("range_start") + F.coalesce("before", F.lit(0))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    return (
        placed.withColumn("before", F.sum("size").over(inside))
        .join(starts, F.col("of_source").eqNullSafe(F.col("start_source")) & (F.col("range") == F.col("start_range")))
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            (epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))).cast("long").alias("taken"),
            "text_key",
        )
    )
