"""The prefix trie of a set of conversations: which openings they share, and what sharing them saves.

Each distinct sequence of first turns is a node.  A node is known by a hash over
its turns and their places, which grows turn by turn, so no conversation is
gathered in one task.  What lies below each node is summed by tree contraction.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourstar.llm.common import stored
from hourstar.llm.order import in_group_order
from hourstar.llm.source_mix import word_count
from hourstar.llm.tree_contraction import subtree_sums

IDS_PER_TEXT = 1000
BUSY = 256


class PrefixTrie(NamedTuple):
    """``nodes``: one row per node.  ``ends``: ``conv_id`` and the ``node`` at which it ends."""

    nodes: DataFrame
    ends: DataFrame


def turn_order(turn: str, role: str, text: str) -> list[Column]:
    """Keys that order the turns of a conversation: by turn, null first; ties by role and text."""
    return [F.col(turn).asc_nulls_first(), F.col(role).asc_nulls_first(), F.substring(text, 1, 64).asc_nulls_first(), F.xxhash64(text).asc()]


def _steps(turns: DataFrame) -> DataFrame:
    """Every turn with the nodes before and after it: hashes of the turns up to there."""
    placed = stored(
        turns.select("conv_id", "stretch", "place", "size", "n_words", *[F.xxhash64(F.lit(i), "place", F.col(f"hash_{i}")).alias(f"own_{i}") for i in (1, 2)]),
        "placed-turns",
    )
    along = Window.partitionBy("stretch", "conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("of").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        placed.groupBy(F.col("conv_id").alias("of"), F.col("stretch").alias("part")).agg(*[F.bit_xor(f"own_{i}").alias(f"all_{i}") for i in (1, 2)])
        .select("of", "part", *[F.coalesce(F.bit_xor(f"all_{i}").over(before), F.lit(0)).alias(f"from_{i}") for i in (1, 2)])
    )
    same = (F.col("stretch") == F.col("part")) & F.col("conv_id").eqNullSafe(F.col("of"))
    ahead = placed.select("*", *[F.bit_xor(f"own_{i}").over(along).alias(f"run_{i}") for i in (1, 2)]).join(carried, same)
    now = [F.col(f"run_{i}").bitwiseXOR(F.col(f"from_{i}")) for i in (1, 2)]
    return ahead.select(
        "conv_id", (F.col("place") + 1).alias("depth"), (F.col("place") + 1 == F.col("size")).alias("ends"), "n_words",
        F.struct(now[0].alias("a"), now[1].alias("b")).alias("node"),
        F.struct(now[0].bitwiseXOR(F.col("own_1")).alias("a"), now[1].bitwiseXOR(F.col("own_2")).alias("b")).alias("parent"))


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``parent_conv_id``.  Parents with very many children, of which there are few, are sent to all tasks."""
    parents = nodes.select(F.col("node").alias("of"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") * BUSY > nodes.count()
    # At most BUSY nodes can each have more than a BUSY-th of all nodes as children.
    few = F.broadcast(parents.where(busy).drop("n_children"))
    under_few = nodes.join(few, F.col("parent") == F.col("of"), "left")
    found = under_few.where("of IS NOT NULL OR parent IS NULL").drop("of")
    others = under_few.where("of IS NULL AND parent IS NOT NULL").drop("of", "parent_conv_id")
    return found.unionByName(others.join(parents.where(~busy).drop("n_children"), F.col("parent") == F.col("of")).drop("of"))


def prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None,
    id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> PrefixTrie:
    """The trie of all conversations in ``turns``, and of those in ``conversations`` that have no turns.

    Turns go by ``turn_col``, null first, ties by role and text; each row is a turn,
    repeated ones too.  A null role or text counts as empty.  A null id is one
    conversation.  Ids are whole numbers.  Without any conversation there are no
    nodes.  Other columns are ignored.

    Columns of ``nodes``: ``node``, ``parent`` (null for the root), ``conv_id`` (the smallest
    member), ``depth``, ``parent_conv_id``, ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (nodes without children in the subtree) and ``saved_tokens`` (words that the
    subtree's members share with an earlier member).
    """
    rows = turns.select(
        F.col(id_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    keys = turn_order("turn", "role", "text")
    short = rows.select("conv_id", "turn", "role", F.substring("text", 1, 64).alias("text"), word_count(F.col("text")).alias("n_words"),
                        F.xxhash64("role", "text").alias("hash_1"), F.xxhash64("text", F.lit(2), "role").alias("hash_2"), F.xxhash64("text").alias("tie"))
    ordered = in_group_order(short, "conv_id", [*keys[:3], F.col("tie").asc()], "ordered-turns")
    steps = stored(_steps(ordered), "trie-steps")
    root = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    members = steps.where("ends").select("conv_id", "node")
    if conversations is not None:
        listed = conversations.select(F.col(id_col).cast("long").alias("conv_id")).distinct()
        turned = members.select(F.col("conv_id").alias("turned"))
        members = members.union(listed.join(turned, F.col("conv_id").eqNullSafe(F.col("turned")), "left_anti").select("conv_id", root))
    members = stored(members, "trie-ends")
    longer = steps.groupBy("node").agg(
        F.min("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"), F.min("n_words").alias("n_words"))
    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<a: long, b: long>").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("n_words"))
    nodes = stored(longer.unionByName(top), "trie-nodes")
    children = nodes.groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, F.col("node") == F.col("of"), "left").drop("of").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")
    own = nodes.select("node", "parent", (F.col("n_children") == 0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_words")).alias("saved_tokens"))
    sums = subtree_sums(own, ["n_leaves", "saved_tokens"]).withColumnRenamed("node", "of")
    summed = _with_parents(nodes).join(sums, F.col("node") == F.col("of"))
    return PrefixTrie(
        summed.select("node", "parent", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"), members)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per node from its texts, which come one after the other."""
    node, digest = None, None
    for batch in batches:
        done = []
        for now, text in zip(batch.column("node").to_pylist(), batch.column("text").to_pylist()):
            if now != node:
                if node is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = now, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if done:
            yield _digest_rows(done)
    if node is not None:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(rows: list[tuple[dict, str]]) -> pa.RecordBatch:
    nodes, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(nodes, pa.struct([("a", pa.int64()), ("b", pa.int64())])), pa.array(digests)], names=["node", "ends_sha256"])


def ends_digests(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: SHA-256 of the ids that end at each node, ascending and comma-joined.

    Up to ``IDS_PER_TEXT`` neighbouring ids are joined before they move, so a node at
    which very many conversations end brings few rows to its task.  Null ids are left out.
    """
    texts = ends.where("conv_id IS NOT NULL").groupBy("node", F.floor(F.col("conv_id") / IDS_PER_TEXT).alias("block")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("text"))
    return texts.repartition("node").sortWithinPartitions("node", "block").select("node", "text").mapInArrow(
        _digests, "node struct<a: long, b: long>, ends_sha256 string")
