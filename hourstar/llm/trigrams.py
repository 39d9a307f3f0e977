"""Trigrams that every match of a regular expression must contain.

A query is ``True`` (no trigram is sure), a trigram, or ``("and" | "or", parts)``.
"""

from __future__ import annotations

from itertools import product
from re import _constants as op
from re import _parser

Query = bool | str | tuple
MAX_STRINGS = 64


def _all(kind: str, parts: list[Query]) -> Query:
    """Join queries; what is always true drops out of an "and" and decides an "or"."""
    if kind == "or" and True in parts:
        return True
    parts = sorted({p for p in parts if p is not True}, key=str)
    return parts[0] if len(parts) == 1 else (kind, tuple(parts)) if parts else True


def _holds(strings: set[str]) -> Query:
    """One of ``strings`` occurs."""
    return _all("or", [_all("and", [s[i : i + 3] for i in range(len(s) - 2)]) for s in strings])


def _one(kind, value) -> tuple[set[str] | None, Query]:
    """Strings that one element stands for (None: too many to list) and its query."""
    if kind is op.LITERAL:
        return {chr(value).lower()}, True
    if kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 4:
        return {chr(v).lower() for _, v in value}, True
    if kind in (op.AT, op.ASSERT, op.ASSERT_NOT):
        return {""}, True
    if kind is op.SUBPATTERN:
        return _sequence(value[-1])
    if kind is op.BRANCH:
        parts = [_sequence(x) for x in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), True
        return None, _all("or", [_holds(strings) if strings is not None else query for strings, query in parts])
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if (least, most) == (0, 1) and strings is not None:
            return strings | {""}, True
        if least == most == 1:
            return strings, query
        return None, (_holds(strings) if strings is not None else query) if least else True
    return None, True


def _sequence(elements) -> tuple[set[str] | None, Query]:
    run, queries, broken = {""}, [], False
    for kind, value in elements:
        strings, query = _one(kind, value)
        queries.append(query)
        if strings is None or len(run) * len(strings) > MAX_STRINGS:
            queries.append(_holds(run))
            run, broken = strings or {""}, True
        else:
            run = {a + b for a, b in product(run, strings)}
    if not broken:
        return run, True
    return None, _all("and", [*queries, _holds(run)])


def trigram_query(pattern: str) -> Query:
    """Boolean query over the lower-cased trigrams of a text that ``pattern`` can match in."""
    strings, query = _sequence(_parser.parse(pattern))
    return query if strings is None else _holds(strings)


def trigrams_of(query: Query) -> set[str]:
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query[1])) if isinstance(query, tuple) else set()
