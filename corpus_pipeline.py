"""From raw documents to a training mix: clean, de-duplicate, decontaminate and weigh sources.

Every stage takes ``(spark, docs, root)`` and returns the documents it keeps, in
the columns it was given; the last one adds how many words to take of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.llm.common import stored
from hourstar.llm.decontamination import contamination
from hourstar.llm.exact_dedup import exact_duplicates
from hourstar.llm.jaccard_join import similar_documents
from hourstar.llm.queries import toxicity_model
from hourstar.llm.source_mix import mix_sources


def _matching(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Join documents with judged rows (``doc_id``, ``text_key`` and more) by id and text; null ids match each other."""
    rows = rows.withColumnsRenamed({"doc_id": "judged_id", "text_key": "judged_text"})
    same = docs["doc_id"].eqNullSafe(rows["judged_id"]) & (F.xxhash64(docs["text"]) == rows["judged_text"])
    return docs.join(rows, same, how)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that score 0.5 or more."""
    return docs.where(toxicity_model(spark, root, docs).score(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of equal texts; of rows repeated in full, one."""
    judged = stored(exact_duplicates(docs).select("doc_id", "text_key", "kept"), "judged-copies")
    kept = _matching(docs, judged.where("NOT kept").select("doc_id", "text_key"), "left_anti")
    repeated = stored(judged.where("kept").groupBy("doc_id", "text_key").count().where("count > 1").drop("count"), "repeated-rows")
    if repeated.isEmpty():
        return kept
    return _matching(kept, repeated, "left_anti").union(_matching(kept, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    judged = similar_documents(docs).where("NOT doc_id <=> class_id").select("doc_id", "text_key")
    return _matching(docs, stored(judged, "near-copies"), "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that repeat a passage of a benchmark item."""
    judged = contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where("n_hit > 0").select("doc_id", "text_key")
    return _matching(docs, stored(judged, "contaminated-documents"), "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents of the mix with ``size`` and ``taken``, the words to take of each, repeats counted."""
    plan = mix_sources(docs).where("taken > 0").select("doc_id", "text_key", "size", "taken")
    docs = docs.drop("size", "taken", "judged_id", "judged_text")
    return _matching(docs, stored(plan, "mix-plan"), "inner").drop("judged_id", "judged_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("source_mix", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``root``, each written before the next begins."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
