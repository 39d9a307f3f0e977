"""Tree contraction and the conversation trie against plain recursion."""

import hashlib
import random

import pytest

from hourstar.llm.prefix_trie import prefix_trie
from hourstar.llm.queries import trie_report
from hourstar.llm.tree_contraction import subtree_sums


def sums(parents, values):
    total = dict(values)
    for node in sorted(parents, reverse=True):  # parents have smaller numbers
        if parents[node] is not None:
            total[parents[node]] += total[node]
    return total


@pytest.mark.parametrize("shape", ["chain", "star", "random", "caterpillar"])
def test_subtree_sums_match_recursion(spark, shape):
    rng = random.Random(shape)
    pick = {"chain": lambda i: i - 1, "star": lambda i: 0, "random": lambda i: rng.randrange(max(0, i - 6), i), "caterpillar": lambda i: i - 1 - i % 2 if i > 1 else 0}[shape]
    parents = {i: None if i == 0 else pick(i) for i in range(70)} | {100: None}
    values = {i: rng.randrange(-5, 50) for i in parents}
    tree = spark.createDataFrame([(i, p, values[i], 1) for i, p in parents.items()], "node long, parent long, v long, one long")
    got = {r.node: (r.v, r.one) for r in subtree_sums(tree, ["v", "one"]).collect()}
    want, sizes = sums(parents, values), sums(parents, dict.fromkeys(parents, 1))
    assert got == {i: (want[i], sizes[i]) for i in parents}


def plain_trie(conversations):
    """Rows of the trie by walking every prefix; ``conversations`` maps ids to lists of (role, text)."""
    members = {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    rows = []
    for node, of in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = {n for n in below if len(n) == len(node) + 1}
        leaves = sum(1 for n in below if not any(m[: len(n)] == n and len(m) > len(n) for m in below))
        saved = sum((len(members[n]) - 1) * (len(n[-1][1].split()) if n else 0) for n in below)
        ends = ",".join(map(str, sorted(c for c in of if len(conversations[c]) == len(node))))
        rows.append((min(of), len(node), min(members[node[:-1]]) if node else None, len(of), len(children), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_trie_matches_plain_prefixes(spark, monkeypatch):
    from hourstar.llm import prefix_trie as module

    monkeypatch.setattr(module, "IDS_PER_TEXT", 3)
    rng = random.Random(1)
    # Made-up turns; few different ones, so that openings are shared.
    turns = [("user", "hello there"), ("user", ""), ("assistant", "one two three"), ("", "hello there")]
    conversations = {i: [turns[int(rng.random() ** 2 * 4)] for _ in range(rng.randrange(6))] for i in range(1, 40)}
    conversations |= {50: turns * 30, 51: turns * 30, 60: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x") for c, own in conversations.items() for i, (r, t) in enumerate(own)]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = trie_report(prefix_trie(frame, ids)).collect()
    assert sorted((tuple(r) for r in got), key=str) == plain_trie(conversations)


def test_no_conversations_and_null_ids(spark):
    frame = spark.createDataFrame([(None, 1, "user", "a b"), (None, 1, "user", "a b"), (7, 2, "user", "a b")], "conv_id long, turn int, role string, text string")
    assert trie_report(prefix_trie(frame.limit(0))).count() == 0
    got = {r.depth: r for r in prefix_trie(frame).nodes.collect()}
    assert [got[d].n_convs for d in (0, 1, 2)] == [2, 2, 1] and got[0].saved_tokens == 2
