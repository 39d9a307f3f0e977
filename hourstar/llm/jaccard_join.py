"""Similarity join on word shingles by chosen paths.

Every run hashes the shingles of a text and picks those below a threshold that
falls with the size of its set, 1 / similarity of them on average.  Texts that
pick the same shingle meet in a bucket.  Large buckets are split again on newly
picked shared shingles, without the texts that share too little with any other to
be similar; small ones are compared in full, first by short sketches and then by
their sets.  Two texts at the threshold share a branch of one run with a known
chance, and runs are repeated until the target recall is reached.  More similar
pairs are found more surely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourstar.llm.common import stored
from hourstar.llm.components import connected_components
from hourstar.llm.shingles import mix, shingle_set

SMALL_BUCKET = 256
BLOCK = 1024
OUTLINE = 128  # bytes


def runs_needed(recall: float, depth: int) -> int:
    """Runs after which two texts at the threshold have met with probability ``recall``.

    A branch goes on for one shared shingle on average, so it survives a level
    with probability 1 - exp(-q), where q is its chance on the levels below.
    """
    survives = 1.0
    for _ in range(depth):
        survives = 1 - math.exp(-survives)
    return math.ceil(math.log(1 - recall) / math.log(1 - survives))


def _picked(shingles: np.ndarray, parents: np.ndarray, similarity: float) -> np.ndarray:
    """Distinct buckets that a set goes to from ``parents``: one for every shingle picked there."""
    limit = np.uint64(min(2**64 - 1, int(2**64 / (similarity * len(shingles)))))
    nodes = [np.empty(0, np.uint64)]
    step = max(1, 2_000_000 // len(shingles))
    for i in range(0, len(parents), step):
        seeds = parents[i : i + step, None]
        picked, which = np.nonzero(shingles[None, :] * (mix(seeds) | np.uint64(1)) + mix(~seeds) <= limit)
        nodes.append(mix(parents[i : i + step][picked] + shingles[which]))
    return np.unique(np.concatenate(nodes))


def _outline(shingles: np.ndarray) -> bytes:
    """Short sketch of a set: a byte of its lowest shingle in each part of the hash range, 0 where it has none."""
    parts = (shingles >> np.uint64(64 - OUTLINE.bit_length() + 1)).astype(np.int64)
    out = np.zeros(OUTLINE, np.uint8)
    lowest, at = np.unique(parts, return_index=True)
    out[lowest] = 1 + shingles[at] % np.uint64(255)
    return out.tobytes()


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in arrays])]).astype(np.int32)
    values = np.concatenate(arrays) if arrays else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(kind.to_pandas_dtype()), kind))


def _sketches(words: int, similarity: float, runs: int):
    first = mix(np.arange(1, runs + 1, dtype=np.uint64))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                texts, sets, nodes, outlines = [], [], [], []
                for text in part.column("text"):
                    shingles = shingle_set(text.as_py(), words)
                    # A text is known by a hash over its whole set of shingles; one without words is not known at all.
                    key = mix(np.add.reduce(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), keepdims=True) ^ np.uint64(len(shingles)))
                    texts.append(int(key.view(np.int64)[0]) if len(shingles) else None)
                    sets.append((shingles >> np.uint64(32)).astype(np.uint32).view(np.int32))
                    outlines.append(_outline(shingles))
                    nodes.append(_picked(shingles, first, similarity).view(np.int64) if len(shingles) else np.empty(0, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(texts, pa.int64()), _lists(sets, pa.int32()),
                     _lists(nodes, pa.int64()), pa.array(outlines, pa.binary())],
                    names=["id", "text_key", "text", "shingles", "nodes", "outline"])
    return sketch


def _splits(similarity: float):
    """Buckets one level further down, from the shingles of a text and the large buckets that hold it."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, shingles, parents in zip(*(batch.column(c) for c in ("text", "shingles", "parents"))):
                spread = mix(shingles.values.to_numpy().view(np.uint32).astype(np.uint64))
                nodes = _picked(spread, parents.values.to_numpy().view(np.uint64), similarity).view(np.int64)
                yield pa.RecordBatch.from_pydict({"text": pa.array(np.full(len(nodes), text.as_py())), "node": pa.array(nodes)})
    return split


def _chosen_rows(sketches: DataFrame, rows: DataFrame) -> DataFrame:
    """The ``sketches`` whose ``row`` is among ``rows``.

    Sketches are long, so they stay where they are: every task gets the choice, at one bit per row of the table.
    """
    part, place = F.expr("row div 32768"), F.col("row") % 32768
    bits = rows.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = sketches.join(F.broadcast(bits), part == F.col("part")).where(F.getbit(byte, (place % 8).cast("int")) == 1)
    return found.drop("part", "bits")


def _without_company(texts: DataFrame, similarity: float, share: float = 1) -> DataFrame:
    """Of ``texts``, those that no other of them can be similar to: too many of their shingles occur nowhere else.

    With a smaller ``share`` of all shingles, fewer of these texts are found, but never others.
    """
    return (
        texts.select("text", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
        .where(F.col("shingle") < share * 2**32 - 2**31)
        .groupBy("shingle").agg(F.min("text").alias("text"), F.max("text").alias("high"), F.max("size").alias("size")).where("text = high")
        .groupBy("text").agg(F.count("*").alias("alone"), F.max("size").alias("size"))
        .where(F.col("alone") > (1 - similarity + 1e-5) * F.col("size")).select("text")
    )


def _buckets(sketches: DataFrame, copies: DataFrame, similarity: float, depth: int) -> DataFrame:
    """``text, node, size``: the buckets to compare in full, each with two texts or more."""
    whole = Window.partitionBy("node")
    # Copies of one text do not make a bucket.
    rows = _chosen_rows(sketches, copies.select(F.col("first_row").alias("row"))).select("text", F.explode("nodes").alias("node"))
    ready = []
    for level in range(1, depth + 1):
        members = rows.withColumns({"size": F.count("*").over(whole), "texts": F.bit_xor("text").over(whole)}).where("size > 1")
        members = stored(members, "bucket-members")  # most buckets end here
        last = level == depth
        ready.append(members if last else members.where(F.col("size") <= SMALL_BUCKET))
        large = members.where(F.col("size") > SMALL_BUCKET)
        if last or large.isEmpty():
            break
        if level == 1:
            # Texts that only share a common passage fill large buckets too, but need not be split further.
            # A part of the shingles shows this for most of them.
            inside = copies.join(large.select("text").distinct(), "text", "left_semi").select("text", F.col("first_row").alias("row"))
            inside = stored(inside, "texts-in-large-buckets")
            for share in (min(1, 1.5 * (1 - similarity)), 1):
                alone = _without_company(_chosen_rows(sketches, inside), similarity, share)
                inside = stored(inside.join(alone, "text", "left_anti"), "texts-to-split")
        parents = large.join(inside, "text").groupBy("row", "text").agg(F.collect_list("node").alias("parents"))
        rows = _chosen_rows(sketches.select("row", "shingles"), inside).join(parents, "row").select("text", "shingles", "parents")
        rows = rows.mapInArrow(_splits(similarity), "text long, node long")
    # Of buckets with the same texts, one is enough.
    return stored(reduce(DataFrame.union, ready).groupBy("text", "size", "texts").agg(F.min("node").alias("node")).drop("texts"), "buckets")


def _shared(lists: list[np.ndarray]) -> np.ndarray:
    """Matrix of how many values two lists have in common."""
    n = len(lists)
    common = np.zeros((n, n), np.float32)
    _, ids, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(n), [len(x) for x in lists])
    rows, ids = rows[counts[ids] > 1], ids[counts[ids] > 1]
    if len(ids):
        ids = np.unique(ids, return_inverse=True)[1]
        order = np.argsort(ids, kind="stable")
        rows, ids = rows[order], ids[order]
        for low in range(0, int(ids[-1]) + 1, 4096):
            i, j = np.searchsorted(ids, [low, low + 4096])
            has = np.zeros((n, min(4096, int(ids[-1]) + 1 - low)), np.float32)
            has[rows[i:j], ids[i:j] - low] = 1
            common += has @ has.T
    return common


def _compare(members: list[tuple], similarity: float) -> dict[str, list]:
    """Links among the texts of one bucket, or between two blocks of it."""
    texts, copies, sides, sets, earlier = zip(*members)
    sizes, copies, sides = np.array([len(s) for s in sets], np.float32), np.array(copies), np.array(sides)
    common = _shared(list(sets))
    linked = common >= np.float32(similarity - 1e-6) * (sizes[:, None] + sizes[None, :] - common)
    if sides.any():
        linked &= sides[:, None] != sides[None, :]
    np.fill_diagonal(linked, False)
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return {}
    linked = linked[np.ix_(some, some)]
    # A pair that meets in several buckets counts in the one with the smallest id.
    counted = linked & (_shared([earlier[i] for i in some]) == 0)
    texts = np.array(texts)[some]
    root = texts.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == root).all():
            break
        root = lower
    return {"text": texts, "root": root, "links": counted @ copies[some]}


def _members(batches: Iterator[pa.RecordBatch], payload: str) -> Iterator[tuple[tuple, list[tuple]]]:
    """Members ``(text, copies, side, payload, earlier)`` of each bucket or pair of blocks, from rows sorted by them."""
    key, members = None, []
    for batch in batches:
        keys = zip(*(batch.column(c).to_pylist() for c in ("node", "low", "high", "size")))
        columns = [batch.column(c).to_pylist() for c in ("text", "copies", "side")]
        for name in (payload, "earlier"):
            column = batch.column(name)
            if pa.types.is_list(column.type):
                values, ends = column.values.to_numpy(), column.offsets.to_numpy()
                columns.append([values[i:j].copy() for i, j in zip(ends[:-1], ends[1:])])
            else:
                columns.append(column.to_pylist())
        for now, row in zip(keys, zip(*columns)):
            if now != key:
                if len(members) > 1:
                    yield key, members
                key, members = now, []
            members.append(row)
    if len(members) > 1:
        yield key, members


def _promising(similarity: float):
    """Members with a partner that looks similar and that no bucket with a smaller id holds as well."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (node, _, _, size), members in _members(batches, "outline"):
            texts, _, sides, outlines, earlier = zip(*members)
            sketch, sides = np.frombuffer(b"".join(outlines), np.uint8).reshape(-1, OUTLINE), np.array(sides)
            filled = (sketch > 0).astype(np.float32)
            either = filled.sum(1)[:, None] + filled.sum(1)[None, :] - filled @ filled.T
            same = np.array([((sketch == s) & (s > 0)).sum(1) for s in sketch])
            near = same >= (similarity - 0.2) * either
            if sides.any():
                near &= sides[:, None] != sides[None, :]
            np.fill_diagonal(near, False)
            some = np.flatnonzero(near.any(1))
            if len(some):
                first = _shared([earlier[i] for i in some]) == 0
                some = some[(near[np.ix_(some, some)] & first).any(1)]
                yield pa.RecordBatch.from_pydict({
                    "text": pa.array(np.array(texts)[some]), "node": pa.array(np.full(len(some), node)), "size": pa.array(np.full(len(some), size))})
    return choose


def _comparisons(similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, members in _members(batches, "shingles"):
            if found := _compare(members, similarity):
                yield pa.RecordBatch.from_pydict(found)
    return compare


def _brought_together(buckets: DataFrame, copies: DataFrame, sketches: DataFrame, payload: str) -> DataFrame:
    """Rows of each bucket side by side, with ``payload`` of their texts; large buckets as pairs of blocks.

    ``earlier`` lists the buckets of the text with smaller ids.
    """
    places = buckets.groupBy("text").agg(F.sort_array(F.collect_set(F.struct("node", "size"))).alias("places")).join(copies, "text")
    places = stored(places.withColumnRenamed("first_row", "row"), "places-of-texts")
    chosen = _chosen_rows(sketches.select("row", payload), places).join(places, "row")
    n_blocks = F.ceil(F.col("place.size") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("text", "place.node"), n_blocks).cast("int")
    return (
        chosen.select("text", "copies", payload, F.transform("places", lambda p: p["node"]).alias("nodes"), F.posexplode("places").alias("before", "place"))
        .withColumn("earlier", F.slice("nodes", 1, F.col("before")))
        .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
        .select("text", "copies", "place.node", "place.size", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                # Within one block all pairs count, between two blocks only those across.
                F.when(F.col("own") > F.col("other"), 1).when(F.col("own") < F.col("other"), 2).otherwise(0).alias("side"), payload, "earlier")
        .repartition(int(buckets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "node", "low", "high")
        .sortWithinPartitions("node", "low", "high", "text")
    )


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    words: int = 5, similarity: float = 0.8, recall: float = 0.999, depth: int = 3,
) -> DataFrame:
    """One row per document: its class of near duplicates and its number of links.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity``.  Documents with equal sets are
    compared once and count as linked to each other.  A class is a connected
    component of links, named by its smallest id.  A text of fewer words is one
    shingle; null texts and texts without words have no links.  Repeated rows
    are copies of each other.  Ids must be whole numbers; null ids keep their
    row.  An empty table gives no rows; other columns are ignored.

    Returns ``id_col``, ``class_id``, ``class_size``, ``n_links``, ``text_key`` (64-bit
    hash of the text as it stands).
    """
    runs = runs_needed(recall, depth)
    sketches = stored(
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("text_key")).mapInArrow(
            _sketches(words, similarity, runs),
            "id long, text_key long, text long, shingles array<int>, nodes array<long>, outline binary")
        .withColumn("row", F.monotonically_increasing_id()),
        "shingle-sketches", differences=True,
    )
    known = sketches.where("text IS NOT NULL")
    # Copies have equal sketches; the first row stands for its text.
    copies = stored(known.groupBy("text").agg(F.count("*").alias("copies"), F.min("id").alias("first_id"), F.min("row").alias("first_row")), "text-copies")
    buckets = _buckets(known, copies, similarity, depth)
    # Short sketches show which texts are worth comparing, and in which of their common buckets.
    worth = stored(_brought_together(buckets, copies, known, "outline").mapInArrow(_promising(similarity), "text long, node long, size long"), "promising-texts")
    links = stored(
        _brought_together(worth, copies, known, "shingles").mapInArrow(_comparisons(similarity), "text long, root long, links long"), "links")
    component = stored(connected_components(links.select(F.col("text").alias("a"), F.col("root").alias("b"))), "classes")
    linked = links.groupBy("text").agg(F.sum("links").alias("links"))
    texts = (
        copies.join(linked, "text", "left").join(component, copies["text"] == component["node"], "left")
        .select(copies["text"].alias("of"), "first_id", "copies", F.coalesce("component", copies["text"]).alias("component"), F.coalesce("links", F.lit(0)).alias("links"))
    )
    classes = texts.groupBy("component").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    texts = stored(texts.join(classes, "component").select("of", "copies", "links", "class_id", "class_size"), "linked-texts")
    return sketches.select("id", "text_key", "text").join(texts, F.col("text") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        "text_key",
    )
