"""Exact duplicates by content-defined chunk recipes.

Each text is cut into chunks that end after a sentence or line, so equal
passages give equal chunks wherever they stand.  A chunk is known by a 64-bit
identifier; one pass over all chunks verifies against SHA-256 digests that no
identifier stands for two different chunks.  Documents are then equal when
their ordered identifier lists are equal.  Only identifiers move between
executors, never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import ascii_lower, row_identity, stored

MIN_CHUNK = 256
MAX_CHUNK = 4096


def chunks(text: Column, least: int = MIN_CHUNK, most: int = MAX_CHUNK) -> Column:
    """Cut ``text`` after the first sentence or line end past ``least`` characters,
    at ``most`` characters at the latest.  The pieces joined give the text."""
    pattern = rf"(?s).{{{least - 1},{most - 1}}}?(?:[.!?\n]|\z)|.{{1,{most}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the group of equal texts it belongs to and whether it stays.

    Texts are equal when identical after lower-casing A-Z; null counts as the
    empty text.  The row with the largest id of a group stays (null ids only if
    the group has no other).  Rows that repeat both id and text stay or go
    together, as nothing tells them apart.  An empty table gives no rows; other
    columns are ignored.

    Returns ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``,
    ``n_chunks``, ``text_key`` (64-bit hash of the text as it stands).
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    recipes = stored(
        docs.select(F.col(id_col).alias("id"), row_identity(id_col, text_col).alias("row"), text.alias("text"))
        .select("id", "row", F.sha2("text", 256).alias("text_sha256"), chunks(F.col("text")).alias("chunks"))
        .select(
            "id", "row", "text_sha256",
            F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe"),
            F.transform("chunks", lambda c: F.unhex(F.sha2(c, 256))).alias("digests"),
        ),
        "recipes",
    )
    clashing = stored(
        recipes.select(F.explode(F.arrays_zip("recipe", "digests")).alias("c"))
        .groupBy(F.col("c.recipe").alias("identifier"))
        .agg(F.min("c.digests").alias("low"), F.max("c.digests").alias("high"))
        .where("low != high").select("identifier"),
        "clashing-chunks",
    )
    # Documents that hold an unverified identifier are compared by digests as well.
    unverified = (
        recipes.select("row", F.explode("recipe").alias("identifier"))
        .join(clashing, "identifier", "left_semi").select("row").distinct().withColumn("by_digest", F.lit(True))
    )
    recipes = recipes.join(unverified, "row", "left").withColumn("digests", F.when(F.col("by_digest"), F.col("digests"))) \
        if not clashing.isEmpty() else recipes.withColumn("digests", F.lit(None).cast("array<binary>"))
    recipes = recipes.withColumn("recipe", F.struct("recipe", "digests"))
    groups = stored(
        recipes.groupBy("recipe").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"),
        "duplicate-groups",
    )
    in_group = F.col("group_size").isNotNull()
    keep_id = F.when(in_group, F.col("keep_id")).otherwise(F.col("id"))
    return recipes.join(groups, "recipe", "left").select(
        F.col("id").alias(id_col),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
        F.size("recipe.recipe").alias("n_chunks"),
        "row.text_key",
    )
