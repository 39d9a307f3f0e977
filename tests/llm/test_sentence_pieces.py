"""Encoding and decoding against the sentencepiece library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hourstar.llm.sentence_pieces import PieceVocabulary, encode_pieces


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=model)


@pytest.fixture(scope="module")
def vocabulary(library):
    return PieceVocabulary(library)


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from("abeinst ▁\n.0é中🤖\x00") | st.characters(exclude_categories=["Cs"])), max_size=4))
def test_ids_equal_those_of_the_library(library, vocabulary, texts):
    ids, ends, agrees = vocabulary.encode(texts)
    assert [ids[i:j].tolist() for i, j in zip(ends, ends[1:])] == [library.encode(t) for t in texts]
    assert all(agrees)


def test_documents_of_all_kinds(spark, library, model):
    texts = [None, "", " ", "  two  spaces\tand\r\nlines ", "in" * 20_000, "ordinary words " * 5000, "ﬁne “quotes” 🤖", "same", "same"]
    docs = spark.createDataFrame([(i, t, "x", [1]) for i, t in enumerate(texts)], "doc_id long, text string, decoded string, ids array<int>")
    got = {r.doc_id: r for r in encode_pieces(docs, model).collect()}
    for i, text in enumerate(texts):
        want = library.encode(text or "")
        assert (got[i].ids, got[i].decoded, got[i].agrees) == (want, library.decode(want), True)
    assert got[3].decoded == texts[3]
    assert encode_pieces(docs.limit(0), model).count() == 0


def test_stretches_are_forgotten_when_there_are_many(library, monkeypatch):
    from hourstar.llm import sentence_pieces

    monkeypatch.setattr(sentence_pieces, "KEPT_SYMBOLS", 10)
    small = PieceVocabulary(library)
    for text in ("one two three four five six seven eight", "two six words", "eight two"):
        ids, _, agrees = small.encode([text])
        assert ids.tolist() == library.encode(text) and agrees == [True]
