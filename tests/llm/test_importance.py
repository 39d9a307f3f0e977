"""Importance resampling against a version that hashes every n-gram by itself."""

import hashlib
import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from hourstar.llm.importance import ngram_crcs, resample, running_crcs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest=2):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lower)
    return [" ".join(words[i : i + n]).encode() for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.text(st.sampled_from("aZé9 -\n中")) | st.text(st.just("x"), min_size=60, max_size=300), max_size=5))
def test_ngram_crcs_follow_from_running_ones(texts):
    found = [running_crcs(t) for t in texts]
    if not found:
        return
    crcs, lengths = (np.concatenate(x) for x in zip(*found))
    docs = np.repeat(np.arange(len(texts)), [len(c) for c, _ in found])
    got = Counter()
    for n in (1, 2, 3):
        values, of = ngram_crcs(crcs, lengths, docs, n)
        got.update(zip(of.tolist(), values.tolist()))
    assert got == Counter((i, crc32(f)) for i, t in enumerate(texts) for f in features(t, 3))


def expected(docs, target, percent, seed, buckets=10_000, min_words=20):
    s, t = (Counter(crc32(f) % buckets for text in texts for f in features(text)) for texts in (docs.values(), target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = {}
    for i, text in docs.items():
        own = features(text)
        weight = sum(gain(crc32(f) % buckets) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i in docs if len(features(docs[i], 1)) >= min_words), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[: len(able) * percent // 100], 1):
        rows[i][3] = rank
    return rows


def test_scores_and_ranks_match_plain_counting(spark):
    docs = {i: " ".join(f"word{(i * k) % 97}" for k in range(i)) for i in range(1, 90)}
    docs |= {100: None, 101: "", 102: "...", 103: "É" * 5000 + " end", 104: "Same words " * 15, 105: "same WORDS " * 15, 106: "long " * 50_000}
    target = ["word1 word2 word3", "same words", None]
    frame = spark.createDataFrame([(i, t, 1, "x") for i, t in docs.items()], "doc_id long, text string, score long, id string")
    items = spark.createDataFrame([(t, 1) for t in target], "text string, id long")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in resample(frame, items, percent=25, seed=7).collect()}
    assert got == expected(docs, target, 25, 7)


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 20), (1, "a b " * 20), (None, "c " * 20), (None, None)], "doc_id long, text string")
    got = resample(docs, docs.limit(0), percent=100).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 4
    assert resample(docs.limit(0), docs).count() == 0
