"""The order message stream: hourly totals and bursts of messages, with redeliveries counted once.

Messages are de-duplicated on ``payload_id`` with streaming state kept for
every id, so a redelivery is ignored however late it comes and no message is
dropped for lateness (the state grows with the number of distinct messages;
use the RocksDB state store for large streams).  Valid messages feed a
complete-mode hourly aggregate written over a results table each trigger;
invalid ones are appended, with their reason, to a quarantine Parquet sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourstar.functions.payloads import judged_payloads
from hourstar.plans.orders import hourly_totals, quarantine
from hourstar.sources.warehouse import replace_table


def start_order_totals(
    stream: DataFrame, results_table: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> list[StreamingQuery]:
    """Start the totals and quarantine queries over an order message stream."""
    spark = stream.sparkSession
    judged = judged_payloads(spark, stream.dropDuplicates(["payload_id"]))

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, results_table)

    totals_writer = (
        hourly_totals(judged).writeStream.outputMode("complete").foreachBatch(overwrite)
        .option("checkpointLocation", f"{checkpoint}/totals")
    )
    quarantine_writer = (
        quarantine(judged).writeStream.outputMode("append").format("parquet")
        .option("path", quarantine_path).option("checkpointLocation", f"{checkpoint}/quarantine")
    )
    if available_now:
        totals_writer = totals_writer.trigger(availableNow=True)
        quarantine_writer = quarantine_writer.trigger(availableNow=True)
    return [totals_writer.start(), quarantine_writer.start()]


def feed_sessions(judged: DataFrame, gap: str) -> DataFrame:
    """Bursts of messages per ``source``: a message more than ``gap`` after the one before it begins a new one."""
    valid = F.col("judged.reason").isNull()
    return judged.groupBy("source", F.session_window("received_at", gap).alias("session")).agg(
        F.min("received_at").alias("session_start"), F.max("received_at").alias("session_end"), F.count(F.lit(1)).alias("messages"),
        F.count_if(valid).alias("valid_messages"), F.coalesce(F.sum(F.when(valid, F.col("judged.total_order_value"))), F.lit(0.0)).alias("total_order_value"),
    ).drop("session")


def start_feed_sessions(stream: DataFrame, results_table: str, checkpoint: str, gap: str = "30 minutes", available_now: bool = True) -> StreamingQuery:
    """Keep the sessions of every feed current in ``results_table`` over an order message stream.

    Every message counts, also one whose payload cannot be totalled.  A message that
    arrives late joins the sessions on both sides of it.
    """
    judged = judged_payloads(stream.sparkSession, stream.dropDuplicates(["payload_id"]))

    def overwrite(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch, results_table)

    writer = feed_sessions(judged, gap).writeStream.outputMode("complete").foreachBatch(overwrite).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
