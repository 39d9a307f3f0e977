"""Work that must not be repeated: on sketches that are not chosen, on buckets met before and on settled suffixes."""

import os
from urllib.parse import urlparse

import numpy as np
from pyspark.sql import functions as F

from hourstar.llm import jaccard_join
from hourstar.llm.common import stored
from hourstar.llm.jaccard_join import _chosen_rows, _without_company, similar_documents
from hourstar.llm.suffix_array import repeated_places


def test_rows_are_chosen_without_shuffling_them(spark):
    sketches = spark.range(0, 100_000, 1, 3).select(F.monotonically_increasing_id().alias("row"), F.col("id").alias("text"))
    wanted = sketches.where("text % 7 = 3 OR text IN (0, 32767, 32768, 99999)").select("row")
    chosen = _chosen_rows(sketches, wanted)
    assert chosen.columns == ["row", "text"]
    assert chosen.select("row").exceptAll(wanted).isEmpty() and chosen.count() == wanted.count()
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and plan.count("Exchange hashpartitioning") == 1


def near_copies(spark, n):
    words = " ".join(f"w{i}" for i in range(200))
    return spark.createDataFrame([(i, f"{words} end{i}") for i in range(n)], "doc_id long, text string")


def written(monkeypatch, label):
    """The tables that the similarity join stores as ``label`` from now on."""
    tables = []

    def keep(df, name, **options):
        if name == label:
            tables.append(df)
        return stored(df, name, **options)

    monkeypatch.setattr(jaccard_join, "stored", keep)
    return tables


def test_every_level_of_large_buckets_is_made_once(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", 8)
    levels = written(monkeypatch, "bucket-members")
    assert {r.n_links for r in similar_documents(near_copies(spark, 30)).collect()} == {29}
    plans = [df._jdf.queryExecution().optimizedPlan().toString() for df in levels]
    assert len(plans) == 3 and all(p.count("Generate explode") + p.count("MapInArrow") == 1 for p in plans)


def test_buckets_with_the_same_texts_are_compared_once(spark, monkeypatch):
    buckets = written(monkeypatch, "buckets")
    assert {r.n_links for r in similar_documents(near_copies(spark, 2)).collect()} == {1}
    assert buckets[0].count() == 2


def test_sorted_lists_take_less_space_as_differences(spark):
    hashes = np.sort(np.random.default_rng(3).integers(-(2**31), 2**31, (500, 300)))
    lists = spark.createDataFrame([([int(x) for x in row],) for row in hashes], "shingles array<int>").coalesce(1)
    sizes = []
    for differences in (False, True):
        table = stored(lists, "lists", differences)
        assert table.exceptAll(lists).isEmpty() and table.count() == 500
        sizes.append(sum(os.path.getsize(urlparse(f).path) for f in table.inputFiles()))
    assert sizes[1] < 0.9 * sizes[0]


def test_a_part_of_the_shingles_shows_no_other_texts_without_company(spark):
    rng = np.random.default_rng(2)
    common, sets = rng.integers(-(2**31), 2**31, 200), []
    for shared in range(0, 200, 5):
        sets.append((shared, [int(x) for x in [*common[:shared], *rng.integers(-(2**31), 2**31, 200 - shared)]]))
    texts = spark.createDataFrame(sets, "text long, shingles array<int>")
    some, all_ = ({r.text for r in _without_company(texts, 0.8, share).collect()} for share in (0.3, 1))
    assert {0, 5, 10} <= some < all_ and max(all_) < 165


def test_copies_are_not_sorted_again_for_every_piece(monkeypatch):
    piece = np.random.default_rng(1).integers(97, 123, 400).astype(np.uint8)
    text, sorted_places = np.tile(piece, 50), []
    lexsort = np.lexsort
    monkeypatch.setattr(np, "lexsort", lambda keys: sorted_places.append(len(keys[0])) or lexsort(keys))
    found = repeated_places(text, np.arange(len(text)) <= len(text) - 200, 200)
    # The last 200 places start no whole string; every other string has a copy.
    assert found[: len(text) - 200].all() and not found[len(text) - 199 :].any()
    assert sum(sorted_places) < 2 * len(text)
