"""Streams of landing loads into hour-partitioned tables.

A landing stream carries rows of loads (``partition_time``, ``loaded_at``,
data columns).  A load may arrive in one micro-batch or in several.  Each batch
is stored first; then every hour for which it brings rows of the newest load is
rebuilt from all stored rows of that load.  An older load arriving late changes
nothing.

Exactly-once: a replayed batch replaces its own stored rows and rebuilds the
same hours, so a restart from the stream checkpoint neither loses nor repeats a
row.  The ledger table lists the loads that each batch applied.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hourstar.operators.star import hour_sizes, star_dimensions, star_join_by_hour
from hourstar.operators.summaries import totals
from hourstar.session import bounded_broadcast
from hourstar.sources.landing import DIMENSIONS, FACT, HOUR, LOADED_AT, data_columns
from hourstar.sources.warehouse import evolve_schema, load_partitions, table_exists


def _ledger(spark: SparkSession, name: str) -> str:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (table_name string, partition_time string, "
        f"loaded_at timestamp, batch_id bigint) USING parquet"
    )
    return name


def store_arrivals(spark: SparkSession, batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Keep the batch's rows in ``table`` by hour and batch, replacing an earlier try; returns all kept rows of its hours."""
    hours = [r[HOUR] for r in batch.select(HOUR).distinct().collect()]
    if table_exists(spark, table):
        evolve_schema(spark, table, batch.schema)
        kept = spark.table(table).drop("batch_id").schema
        have = {c.lower(): c for c in batch.columns}
        batch = batch.select(*[
            F.col(have[f.name.lower()]).alias(f.name) if f.name.lower() in have else F.lit(None).cast(f.dataType).alias(f.name) for f in kept])
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.insertInto(table, overwrite=True)
    else:
        # As a table option, the mode makes every later insert replace its own hours and batch only.
        new = batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.option("partitionOverwriteMode", "dynamic")
        new.partitionBy(HOUR, "batch_id").format("parquet").saveAsTable(table)
    return spark.table(table).where(F.col(HOUR).isin(hours)).drop("batch_id")


def rows_to_apply(batch: DataFrame, arrived: DataFrame) -> DataFrame:
    """All arrived rows of the newest load of each hour for which the batch brings rows of that load."""
    brought = batch.groupBy(HOUR).agg(F.max(LOADED_AT).alias(LOADED_AT))
    newest = arrived.join(bounded_broadcast(brought.select(HOUR)), HOUR, "left_semi").groupBy(HOUR).agg(F.max(LOADED_AT).alias(LOADED_AT))
    return arrived.join(bounded_broadcast(newest.join(brought, [HOUR, LOADED_AT], "left_semi")), [HOUR, LOADED_AT], "left_semi")


def replace_hours_sink(
    spark: SparkSession,
    table_name: str,
    target: str,
    ledger: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
):
    """A ``foreachBatch`` function replacing hours of ``target`` with their newest loads.

    Arrived rows are kept in the table ``<target>_arrivals``.

    ``transform`` turns the load rows of the replaced hours into the rows to
    store (default: the data columns and the hour).
    """
    _ledger(spark, ledger)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rows = rows_to_apply(batch, store_arrivals(spark, batch, batch_id, f"{target}_arrivals")).persist()
        try:
            loads = rows.select(HOUR, LOADED_AT).distinct().collect()
            if not loads:
                return
            out = transform(rows) if transform else rows.select(*data_columns(rows), HOUR)
            load_partitions(spark, out, target)
            marks = [(table_name, r[HOUR], r[LOADED_AT], batch_id) for r in loads]
            spark.createDataFrame(marks, "table_name string, partition_time string, loaded_at timestamp, batch_id bigint") \
                .write.insertInto(ledger)
        finally:
            rows.unpersist()
            batch.unpersist()

    return sink


def start_landing_load(
    stream: DataFrame, table_name: str, target: str, ledger: str, checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None, available_now: bool = True,
) -> StreamingQuery:
    """Start loading a landing stream into hour-partitioned ``target``."""
    spark = stream.sparkSession
    writer = stream.writeStream.foreachBatch(replace_hours_sink(spark, table_name, target, ledger, transform))
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def hour_code_totals(rows: DataFrame) -> DataFrame:
    """Rows and five metric sums per hour and fact ``code1``, as stored by the totals stream."""
    return totals(rows, ["code1", HOUR], row_count="row_count")


def start_wide_table(streams: dict[str, DataFrame], target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the hour-partitioned wide table ``target`` current from the landing streams of the star tables.

    ``streams`` maps the fact and each dimension to its stream; one query reads
    them all.  Each batch is stored, then every hour it brings rows for is
    rebuilt from the newest stored load of each table, so parts of a load and
    loads arriving late end in the same table.
    """
    tagged = [df.withColumn("table_name", F.lit(name)) for name, df in streams.items()]
    union = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), tagged)
    spark = union.sparkSession

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            hours = sorted(r[HOUR] for r in batch.select(HOUR).distinct().collect())
            if not hours:
                return
            arrived = store_arrivals(spark, batch, batch_id, f"{target}_arrivals")
            newest = bounded_broadcast(
                arrived.groupBy("table_name", HOUR).agg(F.max(LOADED_AT).alias(LOADED_AT), F.count(F.lit(1)).alias("row_count")))
            current = arrived.join(newest, ["table_name", HOUR, LOADED_AT], "left_semi")
            fact, *dims = [
                current.where(F.col("table_name") == name).select(HOUR, *data_columns(streams[name])) for name in (FACT, *DIMENSIONS)
            ]
            wide = star_join_by_hour(fact, star_dimensions(dims), hour_sizes(newest))
            load_partitions(spark, wide, target, hours=hours, keep_layout=True)
        finally:
            batch.unpersist()

    writer = union.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
