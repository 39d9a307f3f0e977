"""Suffix arrays by two-stage sorting, with whole-array operations."""

from __future__ import annotations

import numpy as np


def _eights(text: np.ndarray, spare: int) -> np.ndarray:
    """The eight bytes from every place on as one number; zeros follow the text for ``spare`` more places."""
    padded = np.zeros(len(text) + spare + 8, np.uint64)
    padded[: len(text)] = text
    out = np.zeros(len(text) + spare, np.uint64)
    for i in range(8):
        out = (out << np.uint64(8)) | padded[i : i + len(out)]
    return out


def _steps(depth: int) -> list[int]:
    """Offsets of eight-byte pieces that cover the first ``depth`` bytes."""
    return [min(i, max(depth - 8, 0)) for i in range(0, depth, 8)]


def _smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Whether the suffix at each place is smaller than its successor; the last one is not."""
    n = len(text)
    differs = np.append(text[:-1] != text[1:], True)
    rises = np.append(text[:-1] < text[1:], False)
    places = np.where(differs, np.arange(n), n - 1)
    return rises[np.minimum.accumulate(places[::-1])[::-1]]


def suffix_array(text: np.ndarray, depth: int, eights: np.ndarray | None = None) -> np.ndarray:
    """Places of ``text`` (bytes) in the order of their suffixes, exact for the first ``depth`` bytes (8 or more).

    Only suffixes smaller than their successors are sorted directly.  A scan over
    the buckets of first bytes puts each other suffix into its bucket when its
    successor is passed.
    """
    n = len(text)
    if not n:
        return np.empty(0, np.int64)
    eights = _eights(text, depth) if eights is None else eights
    small = _smaller_than_next(text)
    places = np.flatnonzero(small)
    group, tied = np.zeros(len(places), np.int64), np.arange(len(places))
    for step in _steps(depth):
        if not len(tied):
            break
        key, of = eights[places[tied] + step], group[tied]
        if step:
            # Groups whose members agree in this piece as well are in order already.
            mixed = np.zeros(len(places), bool)
            mixed[of[1:][(key[1:] != key[:-1]) & (of[1:] == of[:-1])]] = True
            some = np.flatnonzero(mixed[of])
            order = some[np.lexsort((key[some], of[some]))]
        else:
            some, order = slice(None), np.argsort(key)
        places[tied[some]], key[some] = places[tied[order]], key[order]
        new = np.append(True, (key[1:] != key[:-1]) | (of[1:] != of[:-1]))
        starts = np.flatnonzero(new)
        # A group is named by the place of its first member, so names stay in order.
        group[tied] = tied[starts][np.cumsum(new) - 1]
        tied = tied[np.repeat(np.diff(np.append(starts, len(tied))) > 1, np.diff(np.append(starts, len(tied))))]
    bounds = np.searchsorted(text[places], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []

    def place_before(passed: np.ndarray, byte: int) -> np.ndarray:
        """Send the predecessors of ``passed`` to their buckets; those of the same bucket come back."""
        before = passed[passed > 0] - 1
        before = before[~small[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        same = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if text[part[0]] == byte:
                same = part
            else:
                waiting[text[part[0]]].append(part)
        return same

    for byte in range(256):
        layer = np.concatenate(waiting[byte]) if waiting[byte] else places[:0]
        while len(layer):
            out.append(layer)
            layer = place_before(layer, byte)
        sorted_part = places[bounds[byte] : bounds[byte + 1]]
        if len(sorted_part):
            out.append(sorted_part)
            place_before(sorted_part, byte)
    return np.concatenate(out)


def repeated_places(text: np.ndarray, valid: np.ndarray, depth: int) -> np.ndarray:
    """Which places start a string of ``depth`` bytes that starts at another place too.

    Only ``valid`` places count.  Equal strings are neighbours in the suffix
    array; comparing neighbours gives their common prefixes up to ``depth``.
    """
    eights = _eights(text, depth)
    order = suffix_array(text, depth, eights)
    order = order[valid[order]]
    equal = np.ones(max(len(order) - 1, 0), bool)
    for step in _steps(depth):
        left = np.flatnonzero(equal)
        equal[left] = eights[order[left] + step] == eights[order[left + 1] + step]
    found = np.zeros(len(text), bool)
    found[order[:-1][equal]] = True
    found[order[1:][equal]] = True
    return found
