"""Sums over all subtrees of a forest by parallel tree contraction.

A round first compresses chains: nodes with a single child are passed over, and
the node at the end of the chain hangs from the chain's parent.  Pointers along a
chain double their reach with every join.  Then the leaves are raked: they
are finished and give their sums to their parents.  A round at least halves the
leaves, so deep and bushy trees alike take few rounds.  At last the chains are
opened again in reverse order, which gives every passed-over node its sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourstar.llm.common import stored


def _compress(state: DataFrame, values: Sequence[str]) -> tuple[DataFrame, DataFrame, int]:
    """Pass over the chains of ``state``.

    Returns the other nodes with their new parents, a way back to every
    passed-over node, and the number of steps that the way back takes.
    """
    chain = state.where("chained")
    below = state.select(F.col("node").alias("target"), F.col("chained").alias("open"), *[F.col(f"above_{v}").alias(f"b_{v}") for v in values])
    links = stored(
        chain.join(below, F.col("child") == F.col("target"))
        .select("node", "target", "open", F.col("target").alias("via"), F.lit(0).alias("step"),
                *[(F.col(v) + F.col(f"b_{v}")).alias(f"sum_{v}") for v in values],
                *[(F.col(v) + F.col(f"b_{v}")).alias(f"via_{v}") for v in values]),
        "chain-links",
    )
    steps = 1
    while not links.where("open").isEmpty():
        further = links.select(F.col("node").alias("next"), F.col("target").alias("far"), F.col("open").alias("far_open"), *[F.col(f"sum_{v}").alias(f"far_{v}") for v in values])
        # Open pointers of one chain all lead to different nodes, so no key repeats.
        jumped = links.where("open").join(further, F.col("target") == F.col("next")).select(
            "node", F.col("far").alias("target"), F.col("far_open").alias("open"), F.col("target").alias("via"), F.lit(steps).alias("step"),
            *[(F.col(f"sum_{v}") + F.col(f"far_{v}")).alias(f"sum_{v}") for v in values], *[F.col(f"sum_{v}").alias(f"via_{v}") for v in values])
        links = stored(links.where("NOT open").union(jumped), "chain-links")
        steps += 1
    tops = chain.join(chain.select(F.col("child").alias("inner")), F.col("node") == F.col("inner"), "left_anti")
    tops = tops.select(F.col("node").alias("top"), F.col("parent").alias("new_parent"), *[F.col(f"above_{v}").alias(f"t_{v}") for v in values])
    moved = links.join(tops, F.col("node") == F.col("top")).select(
        F.col("target").alias("of"), "new_parent", *[(F.col(f"sum_{v}") + F.col(f"t_{v}")).alias(f"new_{v}") for v in values])
    rest = state.where("NOT chained").join(moved, F.col("node") == F.col("of"), "left").select(
        "node", F.coalesce("new_parent", "parent").alias("parent"), "child", *values, *[F.coalesce(f"new_{v}", f"above_{v}").alias(f"above_{v}") for v in values])
    return rest, links.select("node", "via", "step", *[F.col(f"via_{v}").alias(v) for v in values]), steps


def subtree_sums(tree: DataFrame, values: Sequence[str]) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node and all below it.

    ``tree`` holds every node once, with its ``parent`` (null for a root) and its
    ``values`` (not null).  Its parents must be nodes of the tree, and no node may lie below itself.
    """
    tree = stored(tree.select("node", "parent", *values, *[F.lit(0).cast("long").alias(f"above_{v}") for v in values]), "tree")
    finished, ways = [], []
    while not tree.isEmpty():
        children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("of")).agg(F.count("*").alias("n"), F.min("node").alias("child"))
        chained = F.coalesce((F.col("n") == 1) & F.col("parent").isNotNull(), F.lit(False))
        state = stored(tree.join(children, F.col("node") == F.col("of"), "left").drop("of").withColumn("chained", chained), "tree-state")
        if state.where("chained").isEmpty():
            rest = state
        else:
            rest, way, steps = _compress(state, values)
            rest = stored(rest, "compressed-tree")
            ways += [way.where(F.col("step") == s).drop("step") for s in reversed(range(steps))]
        leaves = rest.where("child IS NULL")
        finished.append(leaves.select("node", *values))
        given = leaves.groupBy(F.col("parent").alias("of")).agg(*[F.sum(F.col(v) + F.col(f"above_{v}")).alias(f"given_{v}") for v in values])
        tree = stored(
            rest.where("child IS NOT NULL").join(given, F.col("node") == F.col("of"), "left")
            .select("node", "parent", *[(F.col(v) + F.coalesce(f"given_{v}", F.lit(0))).alias(v) for v in values], *[f"above_{v}" for v in values]),
            "raked-tree",
        )
    if not finished:
        return tree.select("node", *values)
    for way in reversed(ways):
        known = reduce(DataFrame.union, finished).select(F.col("node").alias("known"), *[F.col(v).alias(f"k_{v}") for v in values])
        opened = way.join(known, F.col("via") == F.col("known")).select("node", *[(F.col(v) + F.col(f"k_{v}")).alias(v) for v in values])
        finished.append(stored(opened, "opened-chains"))
    return reduce(DataFrame.union, finished)
