"""Exact and near duplicates and repeated passages against brute-force versions."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from hourstar.llm.components import connected_components
from hourstar.llm.exact_dedup import exact_duplicates
from hourstar.llm.jaccard_join import _without_company, runs_needed, similar_documents
from hourstar.llm.repeated_passages import repeated_passages
from hourstar.llm.suffix_array import repeated_places, suffix_array

SCHEMA = "doc_id long, text string, size int, row string, node long"


def frame(spark, texts):
    """Documents with ids from 1 and columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "r", 2) for i, t in enumerate(texts, 1)], SCHEMA)


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10_000)}" for _ in range(n)]


def test_equal_texts_form_groups(spark):
    long = " ".join(words(1, 3000)) + "."
    texts = ["Same", "sAME", "Ärger", "ärger", None, "", long, long.upper(), long + "x"]
    got = {r.doc_id: r for r in exact_duplicates(frame(spark, texts)).collect()}
    assert [got[i].keep_id for i in range(1, 10)] == [2, 2, 3, 4, 6, 6, 8, 8, 9]
    assert [got[i].group_size for i in range(1, 10)] == [2, 2, 1, 1, 2, 2, 2, 2, 1]
    assert [i for i in got if got[i].kept] == [i for i in got if got[i].keep_id == i]
    assert got[1].text_sha256 == hashlib.sha256(b"same").hexdigest()
    assert exact_duplicates(frame(spark, texts).limit(0)).count() == 0


def test_null_ids_and_repeated_rows_keep_their_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b")], "doc_id long, text string")
    got = sorted(((str(r.doc_id), r.keep_id, r.kept) for r in exact_duplicates(docs).collect()), key=str)
    assert got == [("3", 3, True), ("3", 3, True), ("None", 3, False), ("None", None, True), ("None", None, True)]


def test_similar_documents_match_all_pairs(spark):
    base = words(2, 120)
    texts = [" ".join(base), " ".join(base[:60] + ["new"] + base[60:]), " ".join(base[:118]), " ".join(base), " ".join(base[:60] + words(3, 60)),
             None, "", "two words", "Two, words!", *[" ".join(words(k, 80)) for k in range(10, 20)]]
    sets = []
    for text in texts:
        w = [x.strip(",!").lower() for x in (text or "").split()]
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links = [sum(1 for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)) for i, a in enumerate(sets)]
    got = {r.doc_id: r for r in similar_documents(frame(spark, texts)).collect()}
    assert [got[i].n_links for i in range(1, len(texts) + 1)] == links
    assert [got[i].class_id for i in range(1, 10)] == [1, 1, 1, 1, 5, 6, 7, 8, 8]
    assert similar_documents(frame(spark, texts).limit(0)).count() == 0


def test_a_bucket_larger_than_a_block_loses_no_link(spark, monkeypatch):
    from hourstar.llm import jaccard_join

    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 8)
    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    base = words(4, 200)
    texts = [" ".join([*base, f"end{i}"]) for i in range(40)]
    got = similar_documents(frame(spark, texts)).collect()
    assert {(r.class_id, r.class_size, r.n_links) for r in got} == {(1, 40, 39)}


def test_large_groups_of_copies_and_a_common_passage_against_all_pairs(spark):
    """1,100 copies with random edits, most pairs near the threshold, among 400 texts that share one passage only."""
    rng, base, passage = random.Random(8), words(5, 70), words(6, 30)
    texts = [" ".join(w if rng.random() > 0.012 else f"edit{rng.randrange(10**6)}" for w in base) for _ in range(1100)]
    texts += [" ".join(words(1000 + k, 40) + passage) for k in range(400)]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    places = {x: i for i, x in enumerate(set().union(*sets))}
    has = np.zeros((len(sets), len(places)), np.float32)
    for i, of in enumerate(sets):
        has[i, [places[x] for x in of]] = 1
    common, size = has @ has.T, has.sum(1)
    links = (common >= 0.8 * (size[:, None] + size[None, :] - common) - 1e-3).sum(1) - 1
    got = {r.doc_id: r for r in similar_documents(frame(spark, texts)).collect()}
    found = np.array([got[i].n_links for i in range(1, len(texts) + 1)])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() and links[:1100].mean() > 300
    assert (found[1100:] == 0).all() and all(got[i].class_id == i for i in range(1101, 1501))


def test_texts_without_company_can_have_no_partner(spark):
    """Of ten shingles two may occur nowhere else, three may not."""
    sets = {1: range(10), 2: [*range(8), 20, 21], 3: [*range(7), 30, 31, 32], 4: [40]}
    texts = spark.createDataFrame([(k, list(v)) for k, v in sets.items()], "text long, shingles array<int>")
    assert {r.text for r in _without_company(texts, 0.8).collect()} == {3, 4}


def test_runs_reach_the_recall():
    assert runs_needed(0.999, 2) == 11 and runs_needed(0.9, 1) < runs_needed(0.99, 1)


def test_components_of_chains_and_loops(spark):
    edges = [(i, i + 1) for i in range(1, 40)] + [(50, 50), (61, 60), (60, 61), (62, 61)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 60: 60, 61: 60, 62: 60}


@pytest.mark.parametrize("letters", [b"a", b"ab", b"a\x00\xff"])
def test_suffix_array_orders_suffixes(letters):
    rng = random.Random(5)
    for n in range(1, 60):
        text = bytes(rng.choice(letters) for _ in range(n))
        data = np.frombuffer(text, np.uint8)
        cut = [text[i : i + 12].ljust(12, b"\0") for i in suffix_array(data, 12)]
        assert cut == sorted(cut) and len(cut) == n
        times = Counter(text[i : i + 12] for i in range(n - 11))
        valid = np.arange(n) + 12 <= n
        assert repeated_places(data, valid, 12).tolist() == [bool(v) and times[text[i : i + 12]] > 1 for i, v in enumerate(valid)]


@pytest.mark.parametrize("most", [5000, 1])
def test_repeated_passages_match_all_strings(spark, monkeypatch, most):
    from hourstar.llm import repeated_passages as module

    monkeypatch.setattr(module, "MOST_STRETCHES", most)
    shared, length = " ".join(words(6, 60)), 200
    texts = [f"{' '.join(words(k, 30))} {shared} {' '.join(words(k + 50, 30))}" for k in range(4)]
    texts += ["ab" * 300, shared[:199], None, "", "é" * 150, texts[0], " ".join(words(99, 90))]
    data = [(t or "").encode() for t in texts]
    times = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    got = {r.doc_id: r for r in repeated_passages(frame(spark, texts), length=length).collect()}
    for doc_id, d in enumerate(data, 1):
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            if times[d[i : i + length]] > 1:
                gone[i : i + length] = True
        removed = np.zeros(len(d), bool)
        for span in got[doc_id].removed:
            removed[span.start : span.end] = True
        assert (removed == gone).all(), doc_id
        assert got[doc_id].kept_sha256 == hashlib.sha256(np.frombuffer(d, np.uint8)[~gone].tobytes()).hexdigest()
