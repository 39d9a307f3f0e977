"""Toxicity scores from a weighted lexicon, matched by an Aho-Corasick automaton.

Lexicon and exception phrases are learned from labelled texts.  Texts are
folded first: look-alike letters of other alphabets and digits or signs that
stand for letters count as the letters, in the lexicon as well as in the text.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from hourstar.llm.common import stored
from hourstar.llm.shingles import mix, shingle_set

# Cyrillic and Greek letters that look like Latin ones, then digits and the letter l read as letters.
_ALIKE = str.maketrans("авеёкмнорстухіјѕԁαεικνορτυχ0134578l", "abeekmhopctyxijsdaeiknoptuxoieastbi")
_ALIKE.update({0xFF41 + i: chr(97 + i) for i in range(26)})  # full-width a-z
_SIGNS = str.maketrans("@$!|", "asii")
_SIGN_IN_WORD = re.compile(r"(?<=\w)[@$!|]+(?=\w)|(?<!\S)[@$](?=\w)")
_GAP = re.compile(r"[\W_]+")

STEM_LENGTHS = (4, 5, 6)


def fold(text: str | None) -> str:
    """Words of ``text`` in lower case with look-alikes read as plain letters, a space before and after each."""
    text = _SIGN_IN_WORD.sub(lambda m: m[0].translate(_SIGNS), (text or "").lower())
    return f" {_GAP.sub(' ', text.translate(_ALIKE)).strip()} "


@dataclass(frozen=True)
class ToxicityModel:
    """``terms`` start with a space (a word begins there) and may end with one (it ends there)."""

    terms: dict[str, float]
    exceptions: frozenset[str] = field(default_factory=frozenset)
    middle: float = 1.0  # the length-normalised weight that scores 0.5

    def matcher(self) -> Callable[[str], Iterator[tuple[str, float, str]]]:
        """Function from folded text to its matches: term, weight, phrase with the words beside it."""
        automaton = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            automaton.add_word(term, (term, weight))
        if self.terms:
            automaton.make_automaton()

        def matches(line: str) -> Iterator[tuple[str, float, str]]:
            for end, (term, weight) in automaton.iter(line) if self.terms else ():
                start = end - len(term) + 1
                stop = line.find(" ", start + 1)
                before, after = line.rfind(" ", 0, start) + 1, line.find(" ", stop + 1)
                yield term, weight, (line[before:start], line[start + 1 : stop], line[stop + 1 : after])

        return matches

    def scorer(self) -> Callable[[str | None], float]:
        """Function from text to the weight of its matches, divided by a slow function of its length."""
        matches = self.matcher()

        def weigh(text: str | None) -> float:
            line = fold(text)
            found = sum(
                weight for _, weight, (before, word, after) in matches(line)
                if f"{before} {word}" not in self.exceptions and f"{word} {after}" not in self.exceptions)
            return found / (1 + math.log1p(line.count(" ") / 200)) if found else 0.0

        return weigh

    def score(self, text: Column) -> Column:
        """Score of a text column from 0 to 1; null and empty texts score 0."""
        @F.pandas_udf("double")
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weigh = self.scorer()
            for batch in batches:
                values = np.array([weigh(x) for x in batch], float)
                yield pd.Series(values / (values + self.middle))

        return scores(text)


@F.pandas_udf(ArrayType(LongType()))
def _lowest_shingles(texts: pd.Series) -> pd.Series:
    """The lowest shingle of a text under each of four hash functions; near copies agree in most."""
    sets = (shingle_set(text, 5) for text in texts)
    return pd.Series([[int(mix(s ^ np.uint64(k)).min() >> np.uint64(1)) for k in range(4)] if len(s) else [0] * 4 for s in sets])


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words and word beginnings, with a bit for the word that follows."""
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = fold(text).split()
            terms = {}
            for word, after in zip(words, [*words[1:], ""]):
                if f" {word} " not in terms:
                    bit = zlib.crc32(after.encode("utf-8", "replace")) % 63
                    terms[f" {word} "] = bit
                    for n in STEM_LENGTHS:
                        if len(word) > n:
                            terms.setdefault(f" {word[:n]}", bit)
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(terms.keys(), pa.string()), "toxic": pa.array([toxic] * len(terms), pa.int32()),
                "follower": pa.array([1 << bit for bit in terms.values()], pa.int64())})


def _phrase_rows(model: ToxicityModel):
    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = model.matcher()
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                found = {p for _, _, (before, word, after) in matches(fold(text)) for p in (f"{before} {word}", f"{word} {after}")}
                yield pa.RecordBatch.from_pydict({"phrase": pa.array(found, pa.string()), "toxic": pa.array([toxic] * len(found), pa.int32())})
    return phrases


def learn_toxicity(
    labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
    max_terms: int = 5000, max_exceptions: int = 5000, chance: float = 1e-6,
) -> ToxicityModel:
    """Learn lexicon, exception phrases and scale from labelled texts.

    A term is kept when its share of toxic texts would arise by chance with
    less than ``chance``.  Near copies of a text are left out, and uses before
    the same next word count once, so that what is often copied teaches no more.  Exceptions are phrases of a term and
    the word beside it seen in clean texts (two or more) and in no toxic one.
    Only the ``max_terms`` and ``max_exceptions`` strongest reach the driver.
    ``labelled`` should be a bounded sample: one weight per row is collected to
    set the scale.  Rows with a null label are left out.  Without toxic or
    without clean texts the lexicon is empty and every text scores 0.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.col(text_col).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    rows = rows.withColumn("lowest", _lowest_shingles("text"))
    for k in range(4):
        # Of near copies the text with the smallest hash stays, so reruns learn the same.
        first = F.min_by(F.struct("text", "lowest"), F.xxhash64("text")).alias("first")
        rows = rows.groupBy("toxic", F.col("lowest")[k].alias("key")).agg(first).select("toxic", "first.*")
    rows = stored(rows.select("text", "toxic"), "labelled")
    n, n_toxic = rows.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < n_toxic < n:
        return ToxicityModel({})
    rows = rows.repartition(max(2, rows.sparkSession.sparkContext.defaultParallelism))
    share = n_toxic / n
    counted = (
        rows.mapInArrow(_term_rows, "term string, toxic int, follower long").groupBy("term")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"), F.bit_or("follower").alias("followers"))
        .withColumn("expected", (F.col("all") - F.col("bad")) * share / (1 - share))
        .withColumn("weight", F.log((F.col("bad") + 2) / (F.col("expected") + 2)))
        .withColumn("uses", F.least("bad", F.bit_count("followers")))
        .where((F.col("weight") >= 1) & (F.col("uses") * F.log(F.col("bad") / (F.col("all") * share)) >= -math.log(chance)))
    )
    found = {r["term"]: r["weight"] for r in counted.orderBy(F.desc("weight"), "term").limit(max_terms).collect()}
    # A word or stem adds nothing where a shorter stem tells as much.
    terms = {t: w for t, w in found.items() if not any(found.get(t[: k + 1], 0) >= w - 1 for k in STEM_LENGTHS if k + 1 < len(t.rstrip()))}
    model = ToxicityModel(terms)
    phrases = (
        rows.mapInArrow(_phrase_rows(model), "phrase string, toxic int").groupBy("phrase").agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
        .where("bad = 0 AND all >= 2").orderBy(F.desc("all"), "phrase").limit(max_exceptions)
    )
    model = ToxicityModel(terms, frozenset(r["phrase"] for r in phrases.collect()))
    scored = rows.select("toxic", model.score(F.col("text")).alias("score")).toPandas()
    return ToxicityModel(terms, model.exceptions, _middle(scored["score"].to_numpy(), scored["toxic"].to_numpy() == 1))


def _middle(scores: np.ndarray, toxic: np.ndarray) -> float:
    """Weight that parts toxic from clean texts best, both kinds counting alike; halfway where a gap allows it."""
    weights = scores / (1 - scores)  # scored with a middle of 1
    cuts = np.unique(weights)
    right = [(weights[toxic] > c).mean() + (weights[~toxic] <= c).mean() for c in cuts]
    best = int(np.argmax(right))
    above = cuts[best + 1] if best + 1 < len(cuts) else 2 * cuts[best] or 1.0
    return float((cuts[best] + above) / 2)


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str, label_col: str, max_rows: int) -> DataFrame:
    """Up to ``max_rows`` labelled documents, chosen by a hash of their ids."""
    chosen = stored(labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("labelled_id"), F.col(label_col).alias("label_value"))
                    .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(max_rows), "training-ids")
    return docs.join(F.broadcast(chosen), F.col(id_col) == F.col("labelled_id")).withColumn(label_col, F.col("label_value"))
