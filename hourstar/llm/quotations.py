"""Conversations from messages that quote each other.

Lines are parsed by quote level.  What a message says itself is known by hashes
of the normalised passage, alone and with the passage it quotes, and of its lines;
quoted passages are joined to the latest earlier message that says the same.  The
nearest quoted message is the one replied to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourstar.llm.common import stored

_MARKS = r"^((?:[ \t]*>)+)[ \t]?"


def quote_levels(text: Column) -> Column:
    """Lines of ``text`` as ``(level, body)``: the number of leading quote marks and what follows them."""
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS, "").alias("body")))


def passage(lines: Column, level: Column | int) -> Column:
    """What the lines of one quote level say, put together."""
    return F.trim(F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"]), "\n"))


def _keys(lines: Column, level: Column, least: int) -> Column:
    """Hashes of the normalised passage with the one it quotes (weight 3), of the passage alone (weight 2)
    and of its lines of ``least`` characters or more (weight 1)."""
    plain = lambda text: F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    whole, deeper = plain(passage(lines, level)), plain(passage(lines, level + 1))
    single = F.filter(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: plain(x["body"])), lambda x: F.length(x) >= least)
    keyed = F.transform(F.array_distinct(single), lambda x: F.struct(F.lit(1).alias("weight"), F.xxhash64(x).alias("key")))
    alone = F.array(F.struct(F.lit(2).alias("weight"), F.xxhash64(whole).alias("key")))
    both = F.array(F.struct(F.lit(3).alias("weight"), F.xxhash64(whole, deeper).alias("key")))
    return F.when(F.length(whole) == 0, keyed).when(F.length(deeper) == 0, F.concat(alone, keyed)).otherwise(F.concat(both, alone, keyed))


def _latest_before(said: DataFrame, quoted: DataFrame, keys: list[str]) -> DataFrame:
    """``quoted`` with ``original``, the greatest smaller ``id`` in ``said`` with equal ``keys``.

    Both have a ``period`` that grows with the id, so that a frequent key is
    sorted in parts: within a period row by row, between periods by their last ids.
    """
    rows = stored(quoted.withColumn("said", F.lit(None).cast("long")).unionByName(
        said.withColumns({"said": F.col("id"), "level": F.lit(None).cast("int")})), "passages")
    inside = Window.partitionBy(*keys, "period").orderBy("id", F.col("said").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    between = Window.partitionBy(*keys).orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
    periods = rows.groupBy(*keys, "period").agg(F.max("said").alias("last")).select(*keys, "period", F.max("last").over(between).alias("earlier"))
    found = rows.withColumn("inside", F.max("said").over(inside)).where("level IS NOT NULL").join(periods, [*keys, "period"])
    return found.withColumn("original", F.coalesce("inside", "earlier")).where("original IS NOT NULL")


def reply_conversations(messages: DataFrame, id_col: str, text_col: str, thread_col: str | None = None, least: int = 20) -> DataFrame:
    """One row per message: its conversation, the message it replies to and its text without quotes.

    Ids are whole numbers that grow with time.  A quoted passage belongs to a
    message of the same thread (``thread_col``, such as a mailing list; all messages
    without one) that says it.  Of several, those count first that quote the same
    passage themselves, then the latest one before the reply.  A whole passage counts
    before single lines of ``least`` characters or more, a lower quote level before a
    higher one.  Messages that quote
    nothing known start a conversation.  Null texts are empty, rows that repeat
    an id count once, null ids are left out, an empty table gives no rows.

    Sorted by ``conversation_id, depth, message_id``, messages follow what they
    reply to.  Returns these and ``parent_id``, ``text``.
    """
    thread = F.col(thread_col) if thread_col else F.lit(0)
    parsed = messages.where(F.col(id_col).isNotNull()).dropDuplicates([id_col]).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(thread).alias("thread"), quote_levels(F.col(text_col)).alias("lines"))
    edges = F.array(*map(F.lit, parsed.approxQuantile("id", [i / 256 for i in range(1, 256)], 0.001))).cast("array<double>")
    parsed = parsed.withColumn("period", F.size(F.filter(edges, lambda e: e <= F.col("id").cast("double"))))
    said = parsed.select("thread", "id", "period", F.explode(_keys(F.col("lines"), F.lit(0), least)).alias("x")).select("thread", "id", "period", "x.weight", "x.key")
    highest = F.array_max(F.transform("lines", lambda x: x["level"]))
    quoted = (
        parsed.withColumn("highest", highest).where("highest > 0")
        .select("thread", "id", "period", "lines", F.explode(F.sequence(F.lit(1), F.col("highest"))).alias("level"))
        .select("thread", "id", "period", "level", F.explode(_keys(F.col("lines"), F.col("level"), least)).alias("x"))
        .select("thread", "id", "period", "level", "x.weight", "x.key"))
    matched = _latest_before(said, quoted, ["thread", "weight", "key"]).groupBy("id", "level", "original").agg(
        F.max("weight").alias("weight"), F.count("*").alias("matches"))
    parents = matched.groupBy("id").agg(F.min(F.struct("level", -F.col("weight"), -F.col("matches"), -F.col("original"))).alias("best"))
    parents = parents.select(F.col("id").alias("of"), (-F.col("best")["col4"]).alias("parent_id"))
    replies = stored(
        parsed.select("id", passage(F.col("lines"), 0).alias("text")).join(parents, F.col("id") == F.col("of"), "left").select("id", "parent_id", "text"), "replies")
    # Each step doubles the way that every message looks back, until all see the start.
    way = replies.select("id", F.coalesce("parent_id", "id").alias("back"), F.when(F.col("parent_id").isNull(), 0).otherwise(1).alias("depth"))
    while True:
        way = stored(way, "ways-back")
        further = way.select(F.col("id").alias("at"), F.col("back").alias("next"), F.col("depth").alias("more")).where("more > 0")
        if way.join(further, F.col("back") == F.col("at"), "left_semi").isEmpty():
            break
        way = way.join(further, F.col("back") == F.col("at"), "left").select(
            "id", F.coalesce("next", "back").alias("back"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    return replies.join(way, "id").select(
        F.col("back").alias("conversation_id"), "depth", F.col("id").alias("message_id"), "parent_id", "text")
