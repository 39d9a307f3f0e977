"""Secrets in texts, found through a trigram index.

Each rule's regular expression gives a Boolean query over trigrams.  The index
lists, block of documents by block, which documents hold a trigram; the queries
intersect and unite those lists.  Only the candidates are searched for a rule.
Rules without a sure trigram are searched for in every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.llm import spans
from hourstar.llm.common import row_identity, stored
from hourstar.llm.trigrams import Query, trigram_query, trigrams_of


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False


GENERAL = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
)
# Formats that issuers of keys document.
ISSUED = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
_ROW = "struct<id:{id},text_key:bigint>"


def trigram_index(docs: DataFrame, trigrams: Sequence[str], id_col: str, text_col: str) -> DataFrame:
    """``block, trigram, places, rows``: which documents of a block hold the trigram in their lower-cased text.

    ``places`` are their numbers within the block.  The entry of the empty trigram
    lists the ``rows`` of all its documents instead.
    """
    def postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, batch in enumerate(batches):
            found = defaultdict(list)
            for place, text in enumerate(batch.column("text")):
                text = (text.as_py() or "").lower()
                for trigram in trigrams:
                    if trigram in text:
                        found[trigram].append(place)
            block = (TaskContext.get().partitionId() << 32) + number
            yield pa.RecordBatch.from_arrays(
                [pa.array([block] * (len(found) + 1), pa.int64()), pa.array(["", *found], pa.string()), pa.array([None, *found.values()], pa.list_(pa.int32())),
                 pa.array([batch.column("row").to_pylist(), *[None] * len(found)], pa.list_(batch.column("row").type))],
                names=["block", "trigram", "places", "rows"])

    rows = docs.select(row_identity(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    kind = _ROW.format(id=docs.schema[id_col].dataType.simpleString())
    return stored(rows.mapInArrow(postings, f"block long, trigram string, places array<int>, rows array<{kind}>"), "trigram-index")


def candidates(index: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """``row, rules``: the rules whose trigram query a document meets."""
    empty = F.array().cast("array<int>")

    def evaluate(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.element_at("lists", F.lit(query)), empty)
        kind, parts = query
        first, *rest = map(evaluate, parts)
        for part in rest:
            first = (F.array_intersect if kind == "and" else F.array_union)(first, part)
        return first

    def rows_at(places: Column) -> Column:
        return F.transform(places, lambda place: F.get("members", place))

    blocks = index.groupBy("block").agg(
        F.map_from_entries(F.collect_list(F.struct("trigram", "places"))).alias("lists"), F.first("rows", ignorenulls=True).alias("members"))
    found = blocks.select(F.explode(F.array(*[F.struct(F.lit(kind).alias("rule"), rows_at(evaluate(q)).alias("rows")) for kind, q in queries.items()])).alias("x"))
    return found.select("x.rule", F.explode("x.rows").alias("row")).groupBy("row").agg(F.collect_set("rule").alias("rules"))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = GENERAL + ISSUED, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of ``(start, kind, end)``.

    Spans are the leftmost non-overlapping matches of each rule that are long
    enough, in code points, by start and then in the order of ``rules``.  Null
    counts as the empty text.  Repeated rows get equal results, an empty table
    gives no rows, other columns are ignored.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    indexed = {kind: query for kind, query in queries.items() if query is not True}
    rows = docs.select(F.col(id_col).alias("id"), row_identity(id_col, text_col).alias("row"), F.col(text_col).alias("text"))
    if indexed:
        trigrams = sorted(set().union(*map(trigrams_of, indexed.values())))
        found = stored(candidates(trigram_index(docs, trigrams, id_col, text_col), indexed), "secret-candidates")
        rows = rows.join(found, "row", "left")
    else:
        rows = rows.withColumn("rules", F.lit(None).cast("array<string>"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = [(r, re.compile(r.pattern, re.ASCII | (re.IGNORECASE if r.any_case else 0))) for r in rules]
        for batch in batches:
            out = []
            for text, chosen in zip(batch.column("text"), batch.column("rules").to_pylist()):
                text, chosen = text.as_py() or "", chosen or ()
                hits = [
                    (m.start(), place, m.end(), rule.kind)
                    for place, (rule, pattern) in enumerate(compiled) if rule.kind in chosen or rule.kind not in indexed
                    for m in pattern.finditer(text) if len(m[rule.group]) >= rule.least
                ]
                out.append([{"start": a, "kind": kind, "end": b} for a, _, b, kind in sorted(hits)])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.string()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(out, kind)], names=[id_col, "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    return rows.select("id", "text", "rules").mapInArrow(search, f"`{id_col}` {kind}, spans array<struct<start:int,kind:string,end:int>>")


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and written spans of the general rules, and all spans, from ``find_secrets``."""
    kinds = [r.kind for r in GENERAL]
    return found.select(
        id_col, *[spans.count(F.col("spans"), k).alias(f"n_{k}") for k in kinds],
        F.sha2(spans.written(spans.of_kinds(F.col("spans"), kinds)), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"))
