"""Watching loads as they arrive: overdue ones, and the ingest runs that wrote them.

The streams leave a log with one row per load and micro-batch.  A batch that is
replayed after a stop replaces its own rows, and all answers come from the log, so
they depend neither on how loads are split into batches nor on restarts.  The
log grows with the number of loads, not of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourstar.functions.calendar import hour_key, parse_hour_key
from hourstar.sources.landing import HOUR, LOADED_AT
from hourstar.sources.warehouse import store_part, table_exists


def _start(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _tagged(streams: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [df.select(F.lit(name).alias("table_name"), HOUR, LOADED_AT) for name, df in streams.items()])


def _log_loads(batch: DataFrame, batch_id: int, log: str) -> None:
    store_part(batch.groupBy("table_name", HOUR, LOADED_AT).agg(F.count(F.lit(1)).alias("row_count")), log, "batch_id", batch_id)


def start_load_log(streams: dict[str, DataFrame], log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log the loads of several landing streams, named by their tables, in table ``log``."""
    return _start(_tagged(streams), lambda batch, batch_id: _log_loads(batch, batch_id, log), checkpoint, available_now)


def start_run_log(stream: DataFrame, log: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Log a stream of ingest runs in table ``log``."""
    runs = stream.select("run_id", "table_name", HOUR, "start_date", "end_date", "state")
    return _start(runs, lambda batch, batch_id: store_part(batch, log, "batch_id", batch_id), checkpoint, available_now)


def late_loads(log: DataFrame, tables: Sequence[str], delay_minutes: int = 30) -> DataFrame:
    """Table hours without a load in time: ``table_name, partition_time, due_at, arrived_at``.

    Watched are all hours between the first and the last in the log, for each of
    ``tables``.  A load is due ``delay_minutes`` after its hour has closed; the latest
    load time in the log is the clock.  ``arrived_at`` is NULL while nothing has come.
    """
    known = log.agg(F.min(HOUR).alias("first"), F.max(HOUR).alias("last"), F.max(LOADED_AT).alias("clock"))
    hours = F.explode(F.sequence(parse_hour_key(F.col("first")), parse_hour_key(F.col("last")), F.expr("INTERVAL 1 HOUR")))
    watched = known.select("clock", hours.alias("start")).select(
        "clock", hour_key(F.col("start")).alias(HOUR), (F.col("start") + F.make_dt_interval(hours=F.lit(1), mins=F.lit(delay_minutes))).alias("due_at"),
        F.explode(F.array(*[F.lit(t) for t in tables])).alias("table_name"))
    arrived = log.groupBy("table_name", HOUR).agg(F.min(LOADED_AT).alias("arrived_at"))
    late = F.col("arrived_at").isNull() | (F.col("arrived_at") > F.col("due_at"))
    return watched.join(arrived, ["table_name", HOUR], "left").where((F.col("clock") > F.col("due_at")) & late).select("table_name", HOUR, "due_at", "arrived_at")


def start_late_load_alarms(
    streams: dict[str, DataFrame], log: str, alarms: str, checkpoint: str, delay_minutes: int = 30, available_now: bool = True,
) -> StreamingQuery:
    """Log the loads of the streams, and after each batch write newly overdue table hours to ``alarms``, each once."""
    tables = list(streams)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _log_loads(batch, batch_id, log)
        overdue = late_loads(spark.table(log), tables, delay_minutes).select("table_name", HOUR, "due_at")
        if table_exists(spark, alarms):
            raised = spark.table(alarms).where(F.col("batch_id") < batch_id)
            overdue = overdue.join(raised, ["table_name", HOUR], "left_anti")
        store_part(overdue, alarms, "batch_id", batch_id)

    return _start(_tagged(streams), sink, checkpoint, available_now)


def run_load_matches(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Runs beside the loads that they wrote; runs without a load and loads without a run have NULLs.

    A load belongs to a run of its table and hour if it was written between the
    run's start and end.  A run that has not ended has written nothing yet.
    """
    loads = log.groupBy("table_name", HOUR, LOADED_AT).agg(F.sum("row_count").alias("loaded_rows"))
    r, w = runs.alias("r"), loads.alias("w")
    same = (F.col("r.table_name") == F.col("w.table_name")) & (F.col(f"r.{HOUR}") == F.col(f"w.{HOUR}")) & F.col(f"w.{LOADED_AT}").between(F.col("r.start_date"), F.col("r.end_date"))
    return r.join(w, same, "full").select(
        F.coalesce("r.table_name", "w.table_name").alias("table_name"), F.coalesce(f"r.{HOUR}", f"w.{HOUR}").alias(HOUR), "run_id", "state", LOADED_AT, "loaded_rows")
