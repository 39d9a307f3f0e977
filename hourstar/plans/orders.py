"""Order-message jobs: totals, entries, quarantine and redeliveries.

Messages are JSON objects from order id to amount.  A message delivered more
than once is counted once (copies share a ``payload_id``).  Validity and totals
are computed row by row with built-in expressions (see
:mod:`hourstar.functions.payloads`); only the de-duplication shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourstar.functions.calendar import hour_key
from hourstar.functions.payloads import judged_payloads
from hourstar.functions.text import format_total
from hourstar.session import new_space, stored
from hourstar.sources.landing import read_table
from hourstar.sources.warehouse import replace_table


def repeated_ids(raw: DataFrame) -> DataFrame:
    """The ``payload_id`` of every message delivered more than once, found from the ids alone."""
    counted = raw.groupBy("payload_id").agg(F.count(F.lit(1)).alias("n"))
    return stored(counted.where(F.col("n") >= 2).select("payload_id"), "repeated-messages")


def unique_messages(raw: DataFrame) -> DataFrame:
    """One row per ``payload_id`` (rows sharing an id are copies); only repeated messages are de-duplicated."""
    repeated = repeated_ids(raw)
    once = raw.join(repeated, "payload_id", "left_anti")
    return once.unionByName(raw.join(repeated, "payload_id", "left_semi").dropDuplicates(["payload_id"]))


def messages(spark: SparkSession, root: str) -> DataFrame:
    """Order messages, one per ``payload_id``, judged."""
    return judged_payloads(spark, unique_messages(read_table(spark, root, "order_payloads")))


def quarantine(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("judged.reason").isNotNull()).select(
        "payload_id", "received_at", "source", F.col("judged.reason").alias("reason")
    )


def valid(judged: DataFrame) -> DataFrame:
    return judged.where(F.col("judged.reason").isNull())


def order_value_report(spark: SparkSession, root: str) -> DataFrame:
    """Total order value and report line of each valid message.

    The messages are read, de-duplicated and judged once; the judgement (not
    the payload text) is written to a table, from which the quarantine table of
    invalid messages and the report are both taken.
    """
    judged = messages(spark, root).select(
        "payload_id", "received_at", "source", "judged.reason", "judged.n_orders", "judged.total_order_value"
    )
    database, _ = new_space(spark, "order_report")
    replace_table(judged, f"{database}.judged_messages")
    stored = spark.table(f"{database}.judged_messages")
    replace_table(
        stored.where(F.col("reason").isNotNull()).select("payload_id", "received_at", "source", "reason"),
        f"{database}.order_quarantine",
    )
    return stored.where(F.col("reason").isNull()).select(
        "payload_id",
        "n_orders",
        "total_order_value",
        format_total(F.col("total_order_value")).alias("message"),
    )


def order_entries(spark: SparkSession, root: str) -> DataFrame:
    """One row per order id and amount of every valid message."""
    return valid(messages(spark, root)).select("payload_id", F.inline("judged.entries"))


def order_payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Messages that cannot be totalled, with the reason."""
    return quarantine(messages(spark, root))


def hourly_totals(judged: DataFrame) -> DataFrame:
    """Valid messages, orders and order value per UTC arrival hour."""
    return valid(judged).groupBy(hour_key(F.col("received_at")).alias("hour_key")).agg(
        F.count(F.lit(1)).alias("payloads"),
        F.sum("judged.n_orders").alias("orders"),
        F.sum("judged.total_order_value").alias("total_order_value"),
    )


def order_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Order value per arrival hour over valid messages counted once."""
    return hourly_totals(messages(spark, root))


def order_value_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Messages, invalid messages and order value per sending feed."""
    judged = messages(spark, root)
    is_valid = F.col("judged.reason").isNull()
    return judged.groupBy("source").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(~is_valid, True)).alias("invalid"),
        F.coalesce(F.sum(F.when(is_valid, F.col("judged.total_order_value"))), F.lit(0.0)).alias(
            "total_order_value"
        ),
    )


def payload_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered more than once: copies, arrival range and whether all copies are equal.

    Repeated ids are found from the ids alone, and only their rows are compared whole.
    """
    raw = read_table(spark, root, "order_payloads")
    rows = raw.join(repeated_ids(raw), "payload_id", "left_semi")
    per_row = rows.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_row.groupBy("payload_id")
        .agg(
            F.sum("n").alias("copies"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
            (F.count(F.lit(1)) == 1).alias("identical"),
        )
        .where(F.col("copies") >= 2)
    )
