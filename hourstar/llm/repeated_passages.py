"""Removal of passages that repeat anywhere in the corpus, by suffix arrays.

A corpus does not fit one suffix array, so strings that could be equal are
brought together first.  Each string of ``length`` bytes is known by its anchor,
the piece of it with the lowest hash; equal strings have equal anchors.  The
strings of one anchor in a row form a stretch of text.  Anchors that occur once
end there.  Stretches seen twice as a whole are repeated throughout; the other
stretches of a repeated anchor go through a suffix array together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import row_identity, stored
from hourstar.llm.shingles import piece_hashes, range_hashes
from hourstar.llm.suffix_array import repeated_places

PIECE = 32
# Stretches of one anchor that a suffix array takes; more are compared by hashes of their strings.
MOST_STRETCHES = 5000
ARRAY_BYTES = 4_000_000


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row, from running minima of blocks in both directions."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, 1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(backward[: n - width + 1], forward[width - 1 : n])


def stretches(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``anchor, start, strings, own``: runs of strings with one anchor.

    ``start`` is the place of the first string, ``strings`` their number, and
    ``own`` tells whether the anchor occurs twice within the run.
    """
    if len(data) < length:
        return (np.empty(0, np.uint64),) + (np.empty(0, np.int64),) * 2 + (np.empty(0, bool),)
    pieces = piece_hashes(data, PIECE)
    width = length - PIECE + 1
    lowest = _lowest(pieces, width)
    starts = np.flatnonzero(np.append(True, lowest[1:] != lowest[:-1]))
    counts = np.diff(np.append(starts, len(lowest)))
    anchors = lowest[starts]
    # All places of pieces that are an anchor somewhere, sorted by anchor and place.
    kinds = np.unique(anchors)
    at = np.minimum(np.searchsorted(kinds, pieces), len(kinds) - 1)
    places = np.flatnonzero(kinds[at] == pieces)
    keyed = np.sort(at[places] * (len(data) + 1) + places)
    base = np.searchsorted(kinds, anchors) * (len(data) + 1)
    inside = np.searchsorted(keyed, base + starts + counts + width - 1) - np.searchsorted(keyed, base + starts)
    return anchors, starts, counts, inside > 1


def _bytes(value: pa.Scalar) -> np.ndarray:
    return np.frombuffer(value.as_buffer() or b"", np.uint8)


def _find_stretches(length: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                found, sizes = [], []
                for value in part.column("data"):
                    data = _bytes(value)
                    anchors, starts, counts, own = stretches(data, length)
                    whole = range_hashes(data, starts, starts + counts + length - 1)
                    found.append((anchors.view(np.int64), whole.view(np.int64), starts.astype(np.int32), counts.astype(np.int32), own))
                    sizes.append(len(anchors))
                ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
                columns = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x))) for x in zip(*found)]
                yield pa.RecordBatch.from_arrays([part.column("row"), *columns], names=["row", "anchors", "wholes", "starts", "counts", "owns"])
    return find


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of the stretches that need a closer look."""
    for batch in batches:
        for value, runs in zip(batch.column("data"), batch.column("runs").to_pylist()):
            data = value.as_py()
            open_runs = [r for r in runs if r["mixed"]]
            if open_runs:
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([r["anchor"] for r in open_runs], pa.int64()), "whole": pa.array([r["whole"] for r in open_runs], pa.int64()),
                    "strings": pa.array([r["strings"] for r in open_runs], pa.int32()),
                    "stretch": pa.array([data[r["start"] : r["start"] + r["length"]] for r in open_runs], pa.binary())})


def _ranges(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First places and ends of the runs of true flags."""
    edges = np.diff(np.concatenate([[0], flags.view(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def _sort_suffixes(length: int):
    def judge(held: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(h[3] for h in held), np.uint8)
        ends = np.cumsum([len(h[3]) for h in held])
        valid = np.ones(len(text), bool)
        for end in ends:
            valid[end - length + 1 : end] = False
        repeated = repeated_places(text, valid, length)
        out = {"anchor": [], "whole": [], "first": [], "end": []}
        for (anchor, whole, _, stretch), end in zip(held, ends):
            for first, last in zip(*_ranges(repeated[end - len(stretch) : end])):
                for name, value in zip(out, (anchor, whole, first, last)):
                    out[name].append(value)
        return pa.RecordBatch.from_arrays([pa.array(out["anchor"], pa.int64()), pa.array(out["whole"], pa.int64()), pa.array(out["first"], pa.int32()), pa.array(out["end"], pa.int32())], names=list(out))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "whole", "copies", "stretch"))):
                if size >= ARRAY_BYTES and row[0] != held[-1][0]:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield judge(held)
    return sort


def _hash_strings(length: int):
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, whole, value in zip(batch.column("anchor").to_pylist(), batch.column("whole").to_pylist(), batch.column("stretch")):
                hashes = piece_hashes(_bytes(value), length)
                n = len(hashes)
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array(np.full(n, anchor)), "whole": pa.array(np.full(n, whole)), "first": pa.array(np.arange(n, dtype=np.int32)), "string": pa.array(hashes.view(np.int64))})
    return strings


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, digests = [], []
            for value, runs in zip(batch.column("data"), batch.column("repeated").to_pylist()):
                data = _bytes(value)
                change = np.zeros(len(data) + 1, np.int32)
                for r in runs:
                    change[r["first"]] += 1
                    change[r["end"] + length - 1] -= 1
                covered = np.cumsum(change[:-1]) > 0
                spans.append([{"start": int(a), "end": int(b)} for a, b in zip(*_ranges(covered))])
                digests.append(hashlib.sha256(data[~covered].tobytes()).hexdigest())
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(spans, kind), pa.array(digests, pa.string())], names=["row", "removed", "kept_sha256"])
    return remove


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per document: the bytes covered by strings of ``length`` bytes that also start elsewhere.

    Texts count as UTF-8 bytes, null as empty; no string crosses documents, and
    overlaps within one document count.  All strings are judged on the texts as
    they come, so every copy of a passage goes.  Repeated rows are copies like any other.  An empty
    table gives no rows; other columns are ignored.

    Returns ``id_col``, ``n_bytes``, ``removed`` (array of ``start, end`` in bytes),
    ``kept_sha256`` (hex digest of what is left) and ``text_key``.
    """
    rows = docs.select(F.col(id_col).alias("id"), row_identity(id_col, text_col).alias("row"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("data"))
    row = f"row {rows.schema['row'].dataType.simpleString()}"
    found = stored(
        rows.select("row", "data").mapInArrow(
            _find_stretches(length), f"{row}, anchors array<long>, wholes array<long>, starts array<int>, counts array<int>, owns array<boolean>")
        .withColumn("place", F.monotonically_increasing_id()),
        "stretches")
    runs = found.select("place", F.explode(F.arrays_zip("anchors", "wholes", "starts", "counts", "owns")).alias("x")).select(
        "place", F.col("x.anchors").alias("anchor"), F.col("x.wholes").alias("whole"), F.col("x.starts").alias("start"), F.col("x.counts").alias("strings"), F.col("x.owns").alias("own"))
    repeated = stored(
        runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("own").alias("own")).where("n > 1 OR own").select("anchor", "own"), "repeated-anchors")
    runs = stored(runs.drop("own").join(repeated, "anchor"), "repeated-stretches")
    mixed = runs.groupBy("anchor").agg((F.max("own") | (F.min("whole") != F.max("whole"))).alias("mixed"))
    of_row = (
        runs.join(mixed, "anchor").groupBy("place")
        .agg(F.collect_list(F.struct("start", "strings", "anchor", "whole", "mixed", (F.col("strings") + length - 1).alias("length"))).alias("runs"))
        .join(found.select("place", "row"), "place").select("row", "runs").dropDuplicates(["row"])
    )
    # Only documents with a repeated anchor are looked at again.
    texts = stored(rows.select("row", "data").join(of_row, "row"), "texts-with-repeats")
    cut = (
        texts.mapInArrow(_cut, "anchor long, whole long, strings int, stretch binary")
        .groupBy("anchor", "whole").agg(F.count("*").alias("copies"), F.max("strings").alias("strings"), F.min("stretch").alias("stretch"))
    )
    cut = stored(cut, "open-stretches")
    crowded = stored(cut.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > MOST_STRETCHES).select("anchor"), "crowded-anchors")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = "anchor long, whole long, first int, end int"
    judged = (
        cut.join(crowded, "anchor", "left_anti").repartition(partitions, "anchor").sortWithinPartitions("anchor")
        .select("anchor", "whole", "copies", "stretch").mapInArrow(_sort_suffixes(length), places)
    )
    if not crowded.isEmpty():
        strings = stored(cut.join(crowded, "anchor", "left_semi").mapInArrow(_hash_strings(length), "anchor long, whole long, first int, string long"), "crowded-strings")
        twice = strings.groupBy("anchor", "string").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "string")
        judged = judged.union(strings.join(twice, ["anchor", "string"], "left_semi").select("anchor", "whole", "first", (F.col("first") + 1).alias("end")))
    copied = cut.where("copies > 1").select("anchor", "whole", F.lit(0).alias("first"), F.col("strings").alias("end"))
    judged = stored(judged.union(copied), "repeated-strings")
    each = texts.select("row", F.explode("runs").alias("x")).distinct()
    marks = (
        each.where("x.mixed").select("row", "x.start", F.col("x.anchor").alias("anchor"), F.col("x.whole").alias("whole")).join(judged, ["anchor", "whole"])
        .select("row", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("end")).alias("end"))
        .union(each.where("NOT x.mixed").select("row", "x.start", F.col("x.start") + F.col("x.strings")))
    )
    marks = marks.groupBy("row").agg(F.collect_list(F.struct("first", "end")).alias("repeated"))
    removed = stored(
        texts.dropDuplicates(["row"]).select("row", "data").join(marks, "row").mapInArrow(
            _remove(length), f"{row}, removed array<struct<start:int,end:int>>, kept_sha256 string"),
        "removed-passages")
    whole = rows.select("id", "row", F.length("data").cast("long").alias("n_bytes"), F.sha2("data", 256).alias("sha256"))
    return whole.join(removed, "row", "left").select(
        F.col("id").alias(id_col), "n_bytes", F.coalesce("removed", F.array().cast("array<struct<start:int,end:int>>")).alias("removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"), "row.text_key")
