"""Benchmark passages inside training documents, by a distributed positional inverted index.

1. Index the corpus: one posting (term, document, position) wherever a word of the
   benchmark stands.  Every text is cut into words once.
2. Count the postings of each term.
3. In every benchmark window take the rarest terms as its anchors.
4. Intersect the anchors' postings after subtracting each anchor's offset in
   its item.  What is left are alignments: item, document and shift.
5. Compare the words of item and document along each alignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import ascii_lower, row_identity, stored

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words of ``text``: runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.regexp_extract_all(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _items(benchmark: DataFrame, item_col: str, text_col: str) -> DataFrame:
    items = benchmark.select(F.col(item_col).cast("string").alias("item_id"), words(F.col(text_col)).alias("item_words"))
    return stored(items.where(F.size("item_words") > 0).distinct().withColumn("item", F.monotonically_increasing_id()), "benchmark-items")


def positional_index(docs: DataFrame, items: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Postings ``term, row, place`` of all terms of ``items`` in every document, written to the shared folder.

    Every document also has one posting of the empty term, at the place after its last word.
    """
    terms = stored(items.select(F.explode("item_words").alias("term")).union(
        items.sparkSession.range(1).select(F.lit("").alias("term"))).distinct(), "benchmark-terms")
    places = docs.select(row_identity(id_col, text_col).alias("row"), F.posexplode(F.concat(words(F.col(text_col)), F.array(F.lit("")))).alias("place", "term"))
    return stored(places.join(terms, "term", "left_semi").select("term", "row", "place"), "postings")


def rarest_terms(items: DataFrame, postings: DataFrame, window: int, anchors: int) -> DataFrame:
    """``item, position, term, needed, whole``: each window's ``anchors`` rarest terms that the corpus has.

    Windows with a word that the corpus lacks are not ``whole``: they can occur reworded only.
    """
    places = items.select("item", F.size("item_words").alias("n"), F.posexplode("item_words").alias("position", "term"))
    counts = stored(postings.where("term != ''").groupBy("term").agg(F.count("*").alias("frequency")), "term-frequencies")
    # A position opens the window that starts there; a short item is one window.
    ranked = (
        places.join(counts, "term", "left")
        .groupBy("item", "n").agg(F.sort_array(F.collect_list(F.struct("position", F.coalesce("frequency", F.lit(0)).alias("frequency"), "term"))).alias("line"))
        .select("item", "n", "line", F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - window + 1, F.lit(1)))).alias("start"))
        .select("item", "n", F.array_sort(F.transform(
            F.slice("line", F.col("start"), F.lit(window)), lambda x: F.struct(x["frequency"], x["position"], x["term"]))).alias("rare"))
        .select("item", "n", (F.col("rare")[0]["frequency"] > 0).alias("whole"), F.filter("rare", lambda x: x["frequency"] > 0).alias("rare"))
    )
    return stored(
        ranked.select("item", "whole", F.least(F.col("n"), F.lit(anchors)).alias("needed"), F.explode(F.slice("rare", 1, anchors)).alias("x"))
        .select("item", F.col("x.position").alias("position"), F.col("x.term").alias("term"), "needed", "whole").distinct(),
        "benchmark-anchors",
    )


def proximity_matches(postings: DataFrame, anchors: DataFrame, slack: int = 5) -> DataFrame:
    """``item, row, place``: documents in which all rarest terms of some stretch of an item
    stand within ``slack`` words of their order in the item, reworded text included."""
    shifts = postings.join(anchors.drop("whole").distinct(), "term").withColumn("shift", F.col("place") - F.col("position"))
    width = 2 * slack + 1
    # Two overlapping grids of shifts, so that near shifts share a cell of at least one.
    cells = shifts.select("*", F.explode(F.array(F.floor(F.col("shift") / width) * 2, F.floor((F.col("shift") + slack) / width) * 2 + 1)).alias("cell"))
    near = cells.groupBy("item", "row", "cell").agg(
        F.count_distinct("position").alias("found"), F.max("needed").alias("needed"), F.min("place").alias("place"))
    return near.where("found >= needed").groupBy("item", "row").agg(F.min("place").alias("place"))


def exact_matches(docs: DataFrame, items: DataFrame, postings: DataFrame, anchors: DataFrame, id_col: str, text_col: str, window: int) -> DataFrame:
    """``row, item_id, places``: the word places of a document inside windows of an item."""
    alignments = stored(
        postings.join(anchors.where("whole"), "term").groupBy("item", "row", (F.col("place") - F.col("position")).alias("shift"))
        .agg(F.count("*").alias("found"), F.max("needed").alias("needed"))
        .where("found >= needed").select("item", "row", "shift"),
        "alignments",
    )
    shifts = alignments.groupBy("row").agg(F.collect_list(F.struct("item", "shift")).alias("found"))
    texts = docs.select(row_identity(id_col, text_col).alias("row"), F.col(text_col).alias("text")).join(shifts, "row")
    along = (
        texts.select("row", "found", words(F.col("text")).alias("doc_words"))
        .select("row", "doc_words", F.explode("found").alias("x"))
        .join(items.select(F.col("item").alias("of"), "item_id", "item_words", F.size("item_words").alias("n")), F.col("x.item") == F.col("of"))
    )
    equal = F.transform("item_words", lambda word, i: F.when(F.get("doc_words", i + F.col("x.shift")) == word, "1").otherwise("0"))
    width = F.least(F.col("n"), F.lit(window))
    starts = F.filter(F.sequence(F.lit(0), F.col("n") - width), lambda s: F.substring("same", s + 1, width) == F.repeat(F.lit("1"), width))
    return (
        along.select("row", "item_id", "n", F.col("x.shift").alias("shift"), F.array_join(equal, "").alias("same"))
        .select("row", "item_id", "shift", width.alias("width"), starts.alias("starts"))
        .where(F.size("starts") > 0)
        .select("row", "item_id", F.array_distinct(F.flatten(F.transform(
            "starts", lambda s: F.sequence(s + F.col("shift"), s + F.col("shift") + F.col("width") - 1)))).alias("places"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = 10, anchors: int = 2,
) -> DataFrame:
    """One row per document: how much of it repeats benchmark items.

    A window is ``window`` consecutive words of an item; a shorter item is one
    window, an item without words none.  A document word inside any occurrence
    of a window is hit.  Null texts have no words.  Items are known by their id
    as text; a null id counts as one item and is left out of ``items``.  Rows
    repeated in full get equal results.  An empty table on either side is fine;
    other columns are ignored.

    Returns ``id_col``, ``n_words``, ``n_hit``, ``n_items``, ``items`` (sorted ids),
    ``near_items`` (sorted ids of items whose rarest terms stand close together in
    the document, reworded passages included) and ``text_key`` (64-bit hash of the
    text as it stands).
    """
    items = _items(benchmark, item_col, item_text_col)
    postings = positional_index(docs, items, id_col, text_col)
    rare = rarest_terms(items, postings, window, anchors)
    exact = exact_matches(docs, items, postings, rare, id_col, text_col, window).withColumn("near", F.lit(False))
    near = proximity_matches(postings, rare).join(items, "item").select(
        "row", "item_id", F.array().cast("array<int>").alias("places"), F.lit(True).alias("near"))
    matches = stored(
        exact.unionByName(near).groupBy("row").agg(F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("n_hit"),
                            F.array_sort(F.collect_set(F.when(~F.col("near"), F.col("item_id")))).alias("items"),
                            F.array_sort(F.collect_set(F.when(F.col("near"), F.col("item_id")))).alias("near_items"),
                            F.max(F.col("item_id").isNull() & ~F.col("near")).alias("unnamed")),
        "contaminated",
    )
    counted = postings.where("term = ''").select("row", F.col("row.id").alias("id"), F.col("place").cast("long").alias("n_words"))
    return counted.join(matches, "row", "left").select(
        F.col("id").alias(id_col), "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items") + F.col("unnamed").cast("int"), F.lit(0)).cast("long").alias("n_items"),
        *[F.coalesce(c, F.array().cast("array<string>")).alias(c) for c in ("items", "near_items")],
        "row.text_key",
    )
