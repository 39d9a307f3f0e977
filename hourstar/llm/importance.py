"""Importance resampling: draw the documents that look most like a target corpus.

Word n-grams are counted in hash buckets, and a document weighs as much as its
n-grams are more frequent in the target than in the documents.  Gumbel noise on
the weights makes the highest scores a sample without replacement.

The bucket of an n-gram is the CRC-32 of its bytes.  Each text is read once: its
words are joined by single spaces and the running CRC is stored at every word
end.  Over GF(2) the CRC of a text is that of its beginning, shifted by the
length of the rest, plus that of the rest.  So the CRC of any n-gram is the sum of
two stored values, one of them shifted, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import stored
from hourstar.llm.order import in_order

POLYNOMIAL = 0xEDB88320  # of CRC-32, lowest bit first
SHORT = 64
# Letters in lower case, digits and all bytes of non-ASCII characters make words; the rest parts them.
_WORDS = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _byte_steps() -> np.ndarray:
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ POLYNOMIAL, steps >> 1).astype(np.uint32)
    return steps


_STEPS = _byte_steps()


def _apply(tables: np.ndarray, crcs: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Shift CRCs by the tables ``at``: one lookup for each of their four bytes."""
    return tables[at, 0, crcs & 255] ^ tables[at, 1, crcs >> 8 & 255] ^ tables[at, 2, crcs >> 16 & 255] ^ tables[at, 3, crcs >> 24]


def _shifts() -> tuple[np.ndarray, list[np.ndarray]]:
    """Tables that shift a CRC by 0 to 63 bytes, and by 64, 128, 256 ... bytes."""
    now = np.arange(256, dtype=np.uint32)[None, :] << (8 * np.arange(4, dtype=np.uint32))[:, None]
    short = []
    for _ in range(SHORT + 1):
        short.append(now)
        now = _STEPS[now & 255] ^ now >> 8
    doubled = [short.pop()[None]]
    while len(doubled) < 26:
        doubled.append(_apply(doubled[-1], doubled[-1][0])[None])
    return np.array(short), doubled


_SHORT_SHIFTS, _DOUBLED_SHIFTS = _shifts()


def shifted(crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRCs after ``lengths`` zero bytes each."""
    out, left = _apply(_SHORT_SHIFTS, crcs, lengths % SHORT), lengths // SHORT
    for table in _DOUBLED_SHIFTS:
        if not left.any():
            break
        odd = left % 2 == 1
        out[odd], left = _apply(table, out[odd]), left // 2
    return out


def running_crcs(text: str) -> tuple[np.ndarray, np.ndarray]:
    """CRC of the normalised text up to the end of every word, and the lengths of the words in bytes."""
    words = text.encode("utf-8", "replace").translate(_WORDS).split()
    if not words:
        return np.empty(0, np.uint32), np.empty(0, np.uint32)
    first = crc32(words[0])
    crcs = accumulate(words[1:], lambda crc, word: crc32(word, crc32(b" ", crc)), initial=first)
    return np.fromiter(crcs, np.uint32, len(words)), np.fromiter(map(len, words), np.uint32, len(words))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 512):
            part = batch.slice(start, 512)
            found = [running_crcs(text.as_py() or "") for text in part.column("text")]
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array([len(crcs) for crcs, _ in found], pa.int64()),
                 *(pa.array([x.tobytes() for x in column], pa.binary()) for column in zip(*found))],
                names=["id", "n_words", "crcs", "lengths"])


def ngram_crcs(crcs: np.ndarray, lengths: np.ndarray, docs: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """CRCs of all runs of ``n`` words within a document, and their documents, from running CRCs of many documents."""
    first = np.flatnonzero(docs[: len(docs) - n + 1] == docs[n - 1 :]) if len(docs) >= n else np.empty(0, np.int64)
    # Before a word stands nothing, or the words before it and a space.
    begins = np.ones(len(docs), bool)
    begins[1:] = docs[1:] != docs[:-1]
    before = np.zeros(len(docs), np.uint32)
    inverted = ~crcs[:-1]
    before[1:] = ~(_STEPS[(inverted ^ np.uint32(32)) & 255] ^ inverted >> 8)
    before[begins] = 0
    ends = np.cumsum(lengths.astype(np.int64) + 1)
    last = first + n - 1
    size = ends[last] - ends[first] + lengths[first]
    return crcs[last] ^ shifted(before[first], size), docs[first]


def _buckets(part: pa.RecordBatch, sizes: range, n_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets of all n-grams of some documents and the documents they are in, for one length after the other."""
    crcs, lengths = (np.frombuffer(b"".join(part.column(c).to_pylist()), np.uint32) for c in ("crcs", "lengths"))
    docs = np.repeat(np.arange(part.num_rows), part.column("n_words").to_numpy())
    for n in sizes:
        found, of = ngram_crcs(crcs, lengths, docs, n)
        yield found % np.uint32(n_buckets), of


def bucket_counts(scanned: DataFrame, sizes: range, n_buckets: int) -> np.ndarray:
    """N-grams per bucket; the result has ``n_buckets`` values, whatever the size of the data."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                for buckets, _ in _buckets(batch.slice(start, 512), sizes, n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counted = scanned.select("n_words", "crcs", "lengths").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    counts = np.zeros(n_buckets, np.int64)
    for row in counted.collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of its smoothed share in ``target`` over that in ``docs``, rounded down."""
    s, t = docs.astype(float), target.astype(float)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t))))).astype(np.int64)


def _weights(gains: np.ndarray, sizes: range):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                total, n = np.zeros(part.num_rows, np.int64), np.zeros(part.num_rows, np.int64)
                for buckets, docs in _buckets(part, sizes, len(gains)):
                    # Sums of whole numbers this small are exact as doubles.
                    total += np.bincount(docs, gains[buckets], part.num_rows).astype(np.int64)
                    n += np.bincount(docs, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("n_words"), pa.array(n), pa.array(total // np.maximum(n, 1))],
                    names=["id", "n_words", "n_features", "weight"])
    return weigh


def gumbel_noise(id_col: Column, seed: int) -> Column:
    """1000 times Gumbel noise that depends on the id and the seed alone, rounded down."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 2.0**32)))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 25, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
    longest: int = 2, n_buckets: int = 10_000, min_words: int = 20, seed: int = 0,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those with ``min_words`` words.

    Features are all runs of 1 to ``longest`` words, A-Z in lower case, repeats
    counted.  Null texts have no words; a text without words weighs 0.  Equal scores
    are drawn by the smaller id, null ids last.  Repeated rows are drawn one by one.
    Empty tables are fine on both sides; other columns are ignored.

    Returns ``id_col``, ``n_words``, ``n_features``, ``weight``, ``score`` and ``rank``
    (1, 2, 3 ... in the order drawn; null for documents not drawn).
    """
    sizes = range(1, longest + 1)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, n_words long, crcs binary, lengths binary"
    scanned = stored(rows.mapInArrow(_scan, columns), "running-crcs")
    wanted = stored(target.select(F.lit(None).cast(kind).alias("id"), F.col(target_text_col).alias("text")).mapInArrow(_scan, columns), "target-crcs")
    gains = bucket_gains(*(bucket_counts(x, sizes, n_buckets) for x in (scanned, wanted)))
    scored = stored(
        scanned.mapInArrow(_weights(gains, sizes), f"id {kind}, n_words long, n_features long, weight long")
        .withColumn("score", F.col("weight") + gumbel_noise(F.col("id"), seed)),
        "resampling-scores",
    )
    long_enough = F.col("n_words") >= min_words
    drawn = scored.where(long_enough).count() * percent // 100
    ranked = in_order(scored.where(long_enough), [F.col("score").desc(), F.col("id").asc_nulls_last()], "ranked-documents")
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    every = ranked.withColumn("rank", rank).drop("place").unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long")))
    return every.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", "rank")
