"""Corpus jobs over a folder of tables, each ``(spark, root) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.llm import (
    decontamination, exact_dedup, importance, jaccard_join, personal_data, prefix_trie, repeated_passages,
    secret_scan, sentence_pieces, source_mix, toxicity, warc_archive,
)


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy that stays and the size of its group of equal texts."""
    return exact_dedup.exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))


def source_mix_plan(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all sources with weights 1, 2, 3 takes of every document."""
    return source_mix.mix_sources(spark.read.parquet(f"{root}/documents.parquet"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document that repeat ten or more words in a row of a benchmark item, and the items it comes near."""
    found = decontamination.contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.array_join("near_items", ",").alias("near_items"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """Class of near duplicates and number of links of every document (five-word shingles, similarity 0.8)."""
    return jaccard_join.similar_documents(spark.read.parquet(f"{root}/documents.parquet"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows that no model learns from: a fifth of all, by the CRC of the id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame | None = None, max_rows: int = 10_000) -> toxicity.ToxicityModel:
    """Learn from at most ``max_rows`` labelled documents outside the held-out fifth."""
    docs = spark.read.parquet(f"{root}/documents.parquet") if docs is None else docs
    labels = spark.read.parquet(f"{root}/labels.parquet").where(~held_out())
    return toxicity.learn_toxicity(toxicity.training_sample(docs.select("doc_id", "text"), labels, "doc_id", "toxic", max_rows))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled ones that are not held out."""
    model = toxicity_model(spark, root)
    scored = spark.read.parquet(f"{root}/documents.parquet").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts per kind and the places of all of them."""
    return secret_scan.secret_report(secret_scan.find_secrets(spark.read.parquet(f"{root}/documents.parquet")))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, with the words that disclose it: counts per kind and all places."""
    return personal_data.personal_data_report(personal_data.personal_data(spark.read.parquet(f"{root}/documents.parquet")))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page in WARC files, read them back and list their records."""
    return warc_archive.archive_round_trip(spark.read.parquet(f"{root}/pages.parquet")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document covered by 200-byte strings that also start elsewhere, and what is left."""
    found = repeated_passages.repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    lengths = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", lengths.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def piece_ids(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """Number of tokens of every document and digests of its ids and of the text decoded from them.

    ``model`` is a vocabulary file, by default ``piece_bpe_32k.model`` in the folder named by ``TOKENIZER_DIR``.
    """
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = sentence_pieces.encode_pieces(spark.read.parquet(f"{root}/documents.parquet"), model)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents with 20 words or more, drawn by their likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "benchmark"))
    return importance.resample(docs, target, percent=25, seed=7).select("doc_id", "n_features", "weight", "score", "rank")


def trie_report(trie: prefix_trie.PrefixTrie) -> DataFrame:
    """The nodes of a conversation trie, each with a digest of the conversations that end there."""
    digests = prefix_trie.ends_digests(trie.ends).withColumnRenamed("node", "of")
    nodes = trie.nodes.join(digests, F.col("node") == F.col("of"), "left")
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
