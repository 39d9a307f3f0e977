"""Personal data in texts: patterns first, then the words that give it away.

Addresses and numbers are protected entities.  A word discloses an entity when
seeing it makes the entity likely: with the information content
IC = -log p(entity) and the mutual information PMI = log p(entity | word) / p(entity),
the disclosed share is PMI / IC, 1 for a word seen with that entity alone.  Words
above a threshold are marked as well, to be generalised or removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourstar.llm import spans
from hourstar.llm.common import row_identity, stored

KINDS = ("email", "ip", "card", "phone")
WORD_KINDS = ("reveals", "hints")
# Repeats are possessive and start only where a run starts, so long runs cost no second look.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_SPANS = "array<struct<start:int,end:int,value:string>>"
_WORD = r"(?<![\p{L}\p{N}])\p{L}[\p{L}\p{N}]*+"


def matches(text: Column, pattern: str | Column) -> Column:
    """Leftmost non-overlapping matches as ``(start, end, value)`` in code points.

    The texts between matches give the places: each match starts after all
    earlier gaps and matches.
    """
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("out"))

    def add(done: Column, x: Column) -> Column:
        begin = done["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        return F.struct(end.alias("at"), F.array_append(done["out"], F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))).alias("out"))

    pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    return F.when(F.regexp_like(text, pattern), F.aggregate(pairs, start, add, lambda done: done["out"])).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Check digit rule of card numbers: from the right every second digit doubles, the sum ends in 0."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    if kind == "phone":
        return n.between(10, 15)
    if kind == "ip":
        # Long parts fail whatever they are; zeros in front count for nothing.
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_like(p, F.lit(r"^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$")))
    return F.lit(True)


def entities(text: Column) -> Column:
    """Array of ``(start, kind, end, value)`` of the personal data that patterns find."""
    def of_kind(kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(
            m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), m["value"].alias("value")))

    return F.concat(*map(of_kind, KINDS))


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(_WORD), F.lit(0)))


def _within_reach(text: Column, start: Column, end: Column, reach: int) -> Column:
    """``reach`` characters on both sides of a match, without the words that the edges cut."""
    before = F.substring(text, F.greatest(start - reach, F.lit(1)), F.least(start, F.lit(reach + 1)))
    after = F.substring(text, end + 1, F.lit(reach + 1))
    return F.concat_ws(
        " ", F.when(start > reach, F.regexp_replace(before, r"^[\p{L}\p{N}]+", "")).otherwise(before),
        F.when(F.length(after) > reach, F.regexp_replace(after, r"[\p{L}\p{N}]++$", "")).otherwise(after))


def _small(df: DataFrame, most: int = 1_000_000) -> DataFrame:
    """``df``, sent to every executor if it has at most ``most`` rows, so that texts and their words stay in place."""
    return F.broadcast(df) if df.count() <= most else df


def disclosing_words(rows: DataFrame, found: DataFrame, reach: int, prior: float, hints: float, reveals: float) -> DataFrame:
    """``word, kind``: words within ``reach`` characters of a protected entity that disclose it.

    How likely a word makes an entity is estimated from the texts that hold the
    word, as if ``prior`` more texts held it and the entity were as frequent in
    them as everywhere.  So a word seen once counts, but for less than one seen
    often with the same entity alone.  Equal texts count as one everywhere.
    """
    copies = stored(found.select("row.text_key").groupBy("text_key").agg(F.count("*").alias("copies")), "text-copies")
    around = found.where("text IS NOT NULL").select(F.explode("found").alias("x"), "row.text_key", "text").select(
        F.xxhash64("x.kind", F.lower("x.value")).alias("entity"), "text_key",
        _words(_within_reach(F.col("text"), F.col("x.start"), F.col("x.end"), reach)).alias("words"))
    around = stored(around, "surroundings")
    pairs = stored(around.select("entity", "text_key", F.explode("words").alias("word")).distinct().groupBy("entity", "word").agg(F.count("*").alias("together")), "entity-words")
    if pairs.isEmpty():
        return pairs.select("word", F.lit("").alias("kind")).limit(0)
    # Each of n copies adds 1/n, so that texts need not be gathered to count them once.
    parts = rows.select("row.text_key", "text").join(_small(copies.where("copies > 1")), "text_key", "left")
    used = (
        parts.select(F.explode(_words(F.col("text"))).alias("word"), (1 / F.coalesce("copies", F.lit(1))).alias("part"))
        .groupBy("word").agg(F.round(F.sum("part")).alias("used")))
    known = around.select("entity", "text_key").distinct().groupBy("entity").agg(F.count("*").alias("known"))
    usual = F.least(F.col("known") / F.lit(max(copies.count(), 2)), F.lit(0.5))
    likely = F.least((F.col("together") + prior * usual) / (F.col("used") + prior), F.lit(1.0))
    judged = pairs.join(used, "word").join(known, "entity").groupBy("word").agg(F.max(1 - F.log(likely) / F.log(usual)).alias("share"))
    return stored(judged.where(F.col("share") >= hints).select("word", F.when(F.col("share") >= reveals, WORD_KINDS[0]).otherwise(WORD_KINDS[1]).alias("kind")), "disclosing-words")


def personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    reach: int = 60, prior: float = 0.5, hints: float = 0.9, reveals: float = 0.98,
) -> DataFrame:
    """One row per document: ``id_col``, ``spans`` as ``(start, kind, end)`` and ``text_key``.

    Kinds are email, ip, card and phone, then ``reveals`` for words to remove and
    ``hints`` for words to generalise (shares of disclosure from ``reveals`` and
    ``hints`` up).  Places are in code points; spans of different kinds may
    overlap.  Null counts as the empty text.  Repeated rows get equal results,
    an empty table gives no rows, other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), row_identity(id_col, text_col).alias("row"), text.alias("text"))
    found = stored(rows.select("id", "row", entities(F.col("text")).alias("found"), "text").withColumn(
        "text", F.when(F.size("found") > 0, F.col("text"))), "entities")
    terms = disclosing_words(rows, found, reach, prior, hints, reveals)
    plain = F.transform("found", lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    if terms.isEmpty():
        return found.select(F.col("id").alias(id_col), spans.ordered(plain, KINDS).alias("spans"), "row.text_key")
    holding = (
        rows.select("row", F.explode(_words(F.col("text"))).alias("word"))
        .join(_small(terms), "word").groupBy("row").agg(F.map_from_entries(F.collect_set(F.struct("word", "kind"))).alias("kinds")))
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.array_join(F.map_keys("kinds"), "|"), F.lit(r")(?![\p{L}\p{N}])"))
    words = stored(
        rows.join(stored(holding, "disclosing-rows"), "row").dropDuplicates(["row"]).select("row", "kinds", matches(F.col("text"), pattern).alias("hits"))
        .select("row", F.transform("hits", lambda m: F.struct(
            m["start"].alias("start"), F.coalesce(F.element_at("kinds", F.lower(m["value"])), F.lit(WORD_KINDS[1])).alias("kind"), m["end"].alias("end"))).alias("words")),
        "disclosing-spans")
    both = F.concat(plain, F.coalesce("words", F.array().cast("array<struct<start:int,kind:string,end:int>>")))
    return found.join(words, "row", "left").select(F.col("id").alias(id_col), spans.ordered(both, KINDS + WORD_KINDS).alias("spans"), "row.text_key")


def sanitised(text: Column, marked: Column) -> Column:
    """``text`` with its ordered spans replaced by ``[kind]``; words that reveal go without a trace.

    Where spans overlap, the first one counts."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        mark = F.when(s["kind"] == WORD_KINDS[0], "").otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        kept = F.concat(done["out"], F.substring(text, done["at"] + 1, s["start"] - done["at"]), mark)
        return F.when(s["start"] < done["at"], done).otherwise(F.struct(s["end"].alias("at"), kept.alias("out")))

    return F.aggregate(marked, start, add, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts and written spans of the patterns, and all spans, from ``personal_data``."""
    return found.select(
        id_col, *[spans.count(F.col("spans"), k).alias(f"n_{k}") for k in KINDS],
        F.sha2(spans.written(spans.of_kinds(F.col("spans"), KINDS)), 256).alias("base_sha256"), spans.written(F.col("spans")).alias("spans"))
