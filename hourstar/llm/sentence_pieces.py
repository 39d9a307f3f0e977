"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them again.

A text starts as single characters.  Every pair of neighbours that the
vocabulary joins waits on an agenda, best score first and leftmost first among
equals; joining a pair puts the pairs with its new neighbours on the agenda.
No merge crosses the place before a word mark, so texts are cut there.  Stretches
that are new to a batch are merged side by side, each with its own agenda in a row
of a matrix; long ones get a heap.  The sentencepiece library encodes every new stretch as
well, and the result says of each text whether both agree on all of it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

MARK = "▁"  # stands for a space
KEPT_SYMBOLS = 2_000_000
LONGEST_ROW = 48
NEVER = np.iinfo(np.int32).max


def _slices(values: np.ndarray, ends: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slices ``which`` of ``values``, one after the other, and their ends; slice i stops at ``ends[i + 1]``."""
    starts, lengths = ends[which], ends[which + 1] - ends[which]
    new_ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(new_ends[-1]) + np.repeat(starts - new_ends[:-1], lengths)], new_ends


class PieceVocabulary:
    """A merge-type vocabulary, with the ids of stretches of text that it has met."""

    def __init__(self, library: SentencePieceProcessor):
        self.library = library
        size = library.vocab_size()
        if any(library.is_unused(i) for i in range(size)):
            raise ValueError("vocabularies with unused pieces are not supported")
        if not any(library.is_byte(i) for i in range(size)):
            raise ValueError("the vocabulary has no pieces for single bytes")
        normal = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.pieces = {library.id_to_piece(i): i for i in normal}
        self.bytes = {int(library.id_to_piece(i)[3:-1], 16): i for i in range(size) if library.is_byte(i)}
        # Equal scores share a rank; a lower rank is merged first.
        scores = np.array([-library.get_score(i) for i in range(size)])
        self.ranks = np.unique(scores, return_inverse=True)[1].astype(np.int32)
        crossing = any(re.search(f"[^{MARK}]{MARK}", piece) for piece in self.pieces)
        self.stretches = re.compile("(?s).+" if crossing else f"{MARK}*[^{MARK}]+|{MARK}+")
        self._forget()
        # Characters that are no piece get codes above the ids.
        self.others: list[str] = []
        self.codes = np.full(0x110000, -1, np.int32)
        for piece, i in self.pieces.items():
            if len(piece) == 1:
                self.codes[ord(piece)] = i
        joined = {}
        for piece, i in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left is None and cut == 1:
                    left = self._code(piece[0])
                if right is None and cut == len(piece) - 1:
                    right = self._code(piece[-1])
                if left is not None and right is not None:
                    joined[left << 32 | right] = i
        self.pairs = np.array(sorted(joined), np.int64)
        self.joined = np.array([joined[p] for p in self.pairs.tolist()], np.int32)

    def _forget(self) -> None:
        self.met: dict[str, int] = {}
        self.ids, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)
        self.doubted: set[str] = set()

    def _code(self, character: str) -> int:
        if self.codes[ord(character)] < 0:
            self.codes[ord(character)] = len(self.ranks) + len(self.others)
            self.others.append(character)
        return int(self.codes[ord(character)])

    def _join(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces made of two neighbours and their ranks, ``NEVER`` where the vocabulary has none."""
        pair = left.astype(np.int64) << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        found = (self.pairs[at] == pair) & (left >= 0) & (right >= 0)
        return self.joined[at], np.where(found, self.ranks[self.joined[at]], NEVER).astype(np.int32)

    def _merge_rows(self, stretches: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Symbols of short stretches and their numbers, merged side by side; each row holds the agenda of one."""
        lengths = np.array([len(s) for s in stretches])
        width = int(lengths.max()) + 1
        inside = np.arange(width) < lengths[:, None]
        points = np.frombuffer("".join(stretches).encode("utf-32-le", "surrogatepass"), np.uint32)
        for point in np.unique(points[self.codes[points] < 0]):
            self._code(chr(point))
        symbols = np.full(inside.shape, -1, np.int32)
        symbols[inside] = self.codes[points]
        after = np.tile(np.minimum(np.arange(1, width + 1), width - 1), (len(stretches), 1))
        before = np.tile(np.arange(-1, width - 1), (len(stretches), 1))
        piece, rank = np.zeros_like(symbols), np.full(symbols.shape, NEVER, np.int32)
        piece[:, :-1], rank[:, :-1] = self._join(symbols[:, :-1], symbols[:, 1:])
        rows = np.arange(len(stretches))
        while True:
            at = rank[rows].argmin(1)
            waiting = rank[rows, at] < NEVER
            rows, at = rows[waiting], at[waiting]
            if not len(rows):
                break
            gone = after[rows, at]
            following, previous = after[rows, gone], before[rows, at]
            symbols[rows, at] = piece[rows, at]
            symbols[rows, gone], rank[rows, gone] = -1, NEVER
            after[rows, at], before[rows, following] = following, at
            piece[rows, at], rank[rows, at] = self._join(symbols[rows, at], symbols[rows, following])
            some = previous >= 0
            r, p, a = rows[some], previous[some], at[some]
            piece[r, p], rank[r, p] = self._join(symbols[r, p], symbols[r, a])
        left = symbols >= 0
        return symbols[left], left.sum(1)

    def _merge_long(self, text: str) -> list[int]:
        """Merge one stretch of any length with a heap as its agenda."""
        symbols, pieces, ranks = list(text), self.pieces, self.ranks
        after, before = list(range(1, len(text) + 1)), list(range(-1, len(text) - 1))
        agenda = [(int(ranks[pieces[a + b]]), i, i + 1, a + b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if a + b in pieces]
        heapify(agenda)
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not symbols[left] or not symbols[right] or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue  # one of the two has been merged since
            symbols[left], symbols[right] = pair, ""
            after[left] = after[right]
            if after[left] < len(symbols):
                before[after[left]] = left
            for a, b in ((before[left], left), (left, after[left])):
                if a >= 0 and b < len(symbols) and (joined := symbols[a] + symbols[b]) in pieces:
                    heappush(agenda, (int(ranks[pieces[joined]]), a, b, joined))
        return [pieces[s] if s in pieces else self._code(s) for s in symbols if s]

    def _spelled(self, symbols: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of merged symbols: a character that is no piece becomes its bytes."""
        size = len(self.ranks)
        others = [[self.bytes[b] for b in c.encode()] for c in self.others]
        values = np.concatenate([np.arange(size), *others]).astype(np.int32)
        ends = np.concatenate([np.arange(size + 1), size + np.cumsum([len(o) for o in others])]).astype(np.int64)
        ids, id_ends = _slices(values, ends, symbols)
        return ids, id_ends[np.cumsum(counts)]

    def _meet(self, stretches: set[str]) -> None:
        """Learn the ids of the stretches not met before, and compare them with the library's."""
        if len(self.ids) > KEPT_SYMBOLS:
            self._forget()
        new = sorted(stretches - self.met.keys(), key=len)
        if not new:
            return
        short = [s for s in new if len(s) <= LONGEST_ROW]
        merged = [self._merge_rows(short[i : i + 4096]) for i in range(0, len(short), 4096)]
        merged += [(np.array(m, np.int32), np.array([len(m)])) for m in map(self._merge_long, new[len(short):])]
        ids, ends = self._spelled(*map(np.concatenate, zip(*merged)))
        # The library puts the mark of the first word there itself.
        adds_mark = self.library.normalize("a") != "a"
        theirs = self.library.encode([s[1:] if adds_mark else s for s in new], num_threads=1)
        if adds_mark and MARK in new:  # an empty text would get no mark
            theirs[new.index(MARK)] = [self.library.piece_to_id(MARK)]
        their_ends = np.cumsum(np.fromiter(map(len, theirs), np.int64, len(new)))
        flat = np.fromiter(chain.from_iterable(theirs), np.int32, their_ends[-1])
        if not np.array_equal(ends, their_ends) or not np.array_equal(ids, flat):
            own = np.split(ids, ends[:-1])
            self.doubted.update(s for s, a, b in zip(new, own, theirs) if a.tolist() != b)
        self.met.update(zip(new, range(len(self.met), len(self.met) + len(new))))
        self.ends = np.concatenate([self.ends, len(self.ids) + ends])
        self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bool]]:
        """Ids of texts one after the other, where each text's end, and whether the library agrees."""
        cut = [self.stretches.findall(self.library.normalize(t)) for t in texts]
        self._meet(set().union(*cut))
        which = np.fromiter(map(self.met.__getitem__, chain.from_iterable(cut)), np.int64)
        ids, ends = _slices(self.ids, self.ends, which)
        ends = ends[np.cumsum([0, *map(len, cut)])]
        return ids, ends, [self.doubted.isdisjoint(c) for c in cut]


def _encoder(model: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = SentencePieceProcessor(model_proto=model)
        vocabulary = PieceVocabulary(library)
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                ids, ends, agrees = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
                decoded = library.decode([x.tolist() for x in np.split(ids, ends[1:-1])], num_threads=1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(ids)),
                     pa.array(decoded, pa.string()), pa.array(agrees, pa.bool_())],
                    names=["id", "ids", "decoded", "agrees"])
    return encode


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with the vocabulary in the file ``model`` and decode it again.

    ``model`` holds a merge-type (BPE) vocabulary with pieces for single bytes; only
    Spark's driver reads the file.
    No begin or end ids are added.  Null counts as the empty text, which has no
    ids.  Repeated rows get equal results, an empty table gives no rows, and
    other columns are ignored.

    Returns ``id_col``, ``ids``, ``decoded`` (the text that the ids stand for) and
    ``agrees`` (whether the sentencepiece library gives the same ids).
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    encoded = rows.mapInArrow(_encoder(Path(model).read_bytes()), f"id {kind}, ids array<int>, decoded string, agrees boolean")
    return encoded.withColumnRenamed("id", id_col)
