"""Incremental maintenance: the hour-partitioned wide table and the dimension history.

Both jobs advance in steps and record each finished step in a progress table
of the run's database.  A step's output is written before its progress row, and
every write replaces what the step owns, so a job stopped at any point resumes
from its last recorded step and reaches the same final state.  Each step reads
back written tables rather than extending the previous step's plan, which keeps
lineage short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hourstar.functions.calendar import utc_date
from hourstar.operators.dimensions import code_pairs_per_hour
from hourstar.plans.common import StarLoads, landing, wide_for_hours
from hourstar.plans.jobs import Space, open_space
from hourstar.sources.landing import HOUR, LOADED_AT, current_loads
from hourstar.sources.warehouse import load_partitions, replace_table

LEDGER_SCHEMA = "table_name string, partition_time string, loaded_at timestamp, step bigint"
PROGRESS_SCHEMA = "step bigint, continues bigint, loads map<string, bigint>, open_versions string"


def applied_loads(spark: SparkSession, space: Space) -> str:
    name = space.table("applied_loads")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({LEDGER_SCHEMA}) USING parquet")
    return name


@dataclass(frozen=True)
class Arrivals:
    """One step of a job that follows the loads: those of one day, and all that are known by then."""

    step: int
    hours: list[str]
    seen: DataFrame
    pending: DataFrame


def arrivals(spark: SparkSession, star: StarLoads, ledger: str, max_steps: int | None = None) -> Iterator[Arrivals]:
    """The steps still to do: per UTC day, the loads that arrived on it and are not in ``ledger``.

    A step is recorded in the ledger when the caller asks for the next one, so a
    step that was stopped is done again.
    """
    key = ["table_name", HOUR, LOADED_AT]
    loads = star.loads.select(*key).dropna().withColumn("arrival_day", utc_date(F.col(LOADED_AT)))
    waiting = loads.join(spark.table(ledger).select(*key), key, "left_anti")
    days = [r["arrival_day"] for r in waiting.select("arrival_day").distinct().orderBy("arrival_day").collect()]
    done = spark.table(ledger).agg(F.max("step").alias("step")).first()["step"]
    first = 0 if done is None else done + 1
    for step, day in enumerate(days[:max_steps], start=first):
        applied = spark.table(ledger).select(*key, F.lit(True).alias("applied"))
        seen = loads.join(applied, key, "left").where(F.col("applied") | (F.col("arrival_day") == F.lit(day)))
        pending = seen.where(F.col("applied").isNull())
        hours = sorted(r[HOUR] for r in pending.select(HOUR).distinct().collect())
        yield Arrivals(step, hours, seen, pending)
        pending.select(*key, F.lit(step).cast("bigint").alias("step")).write.insertInto(ledger)


def wide_table_incremental(
    spark: SparkSession, root: str, space: Space | None = None, max_steps: int | None = None
) -> DataFrame:
    """Keep an hour-partitioned wide table current as loads arrive, step by arrival day.

    Each step takes the loads that arrived on one UTC day and are not yet in the
    ledger, rebuilds the wide table of exactly the hours they touch, replaces
    those partitions, then records the loads.  An hour is rebuilt from the
    step's loads and every load in the ledger, so a load that shows up after
    later ones were applied never takes the other tables back.  Other hours are
    not rewritten.  Pass the ``space`` of a stopped run to resume it;
    ``max_steps`` bounds how many steps this call applies.
    """
    space = space or open_space(spark, "wide_incremental")
    target = space.table("wide_table_hours")
    star = StarLoads(spark, root)
    for new in arrivals(spark, star, applied_loads(spark, space), max_steps):
        load_partitions(spark, wide_for_hours(star, new.hours, among=new.seen, by_hour=True), target, hours=new.hours, keep_layout=True)
    stored = spark.table(target)
    return stored.select(HOUR, *[c for c in stored.columns if c != HOUR])


def _islands(pairs: DataFrame, codes) -> DataFrame:
    by_id = Window.partitionBy("id").orderBy(HOUR)
    by_tuple = Window.partitionBy("id", *codes).orderBy(HOUR)
    return (
        pairs.withColumn("island", F.row_number().over(by_id) - F.row_number().over(by_tuple))
        .groupBy("id", *codes, "island")
        .agg(F.min(HOUR).alias("valid_from"), F.max(HOUR).alias("valid_to"), F.count(F.lit(1)).alias("hours"))
        .drop("island")
    )


def extend_history(open_versions: DataFrame | None, chunk: DataFrame, codes) -> tuple[DataFrame, DataFrame]:
    """Merge the versions of a new run of hours into the open versions of a history.

    ``open_versions`` holds each id's latest version.  An id's first new version
    extends its open version when the codes are equal (NULL equal to NULL);
    otherwise the open version is closed.  Returns ``(closed, still_open)``: the
    versions closed by this run of hours, and each id's latest version after it.
    Ids absent from the new hours keep their open version.
    """
    cols = ["id", *codes, "valid_from", "valid_to", "hours"]
    ranked = chunk.withColumn("__r", F.row_number().over(Window.partitionBy("id").orderBy("valid_from"))) \
        .withColumn("__n", F.count(F.lit(1)).over(Window.partitionBy("id")))
    if open_versions is None:
        closed = ranked.where(F.col("__r") < F.col("__n")).select(*cols)
        return closed, ranked.where(F.col("__r") == F.col("__n")).select(*cols)
    o = open_versions.select(*[F.col(c).alias(f"o_{c}") for c in cols])
    f = ranked.where(F.col("__r") == 1).select(*[F.col(c).alias(f"f_{c}") for c in cols], F.col("__n").alias("f_n"))
    j = o.join(f, F.col("o_id") == F.col("f_id"), "full")
    same = F.col("o_id").isNotNull() & F.col("f_id").isNotNull()
    for c in codes:
        same = same & F.col(f"o_{c}").eqNullSafe(F.col(f"f_{c}"))

    def version(p, **over):
        return F.struct(*[over.get(c, F.col(f"{p}_{c}")).alias(c) for c in cols])

    merged = version("o", valid_to=F.col("f_valid_to"), hours=F.col("o_hours") + F.col("f_hours"))
    # Per id: the merged or new first version, and the old open version if it closes.
    first = F.when(same, merged).when(F.col("f_id").isNotNull(), version("f"))
    first_is_last = F.col("f_n") == 1
    entries = j.select(
        F.explode(
            F.filter(
                F.array(
                    F.struct(F.lit(False).alias("open"), F.when(~same & F.col("f_id").isNotNull() & F.col("o_id").isNotNull(), version("o")).alias("v")),
                    F.struct(F.lit(False).alias("open"), F.when(F.col("f_id").isNotNull() & ~first_is_last, first).alias("v")),
                    F.struct(F.lit(True).alias("open"), F.when(F.col("f_id").isNotNull() & first_is_last, first).alias("v")),
                    F.struct(F.lit(True).alias("open"), F.when(F.col("f_id").isNull(), version("o")).alias("v")),
                ),
                lambda e: e["v"].isNotNull(),
            )
        ).alias("e")
    ).select("e.open", "e.v.*")
    later = ranked.where(F.col("__r") > 1)
    closed = entries.where(~F.col("open")).select(*cols).unionByName(
        later.where(F.col("__r") < F.col("__n")).select(*cols)
    )
    still_open = entries.where(F.col("open")).select(*cols).unionByName(
        later.where(F.col("__r") == F.col("__n")).select(*cols)
    )
    return closed, still_open


def _kept_steps(spark: SparkSession, progress: str) -> list:
    """The recorded steps that make up the current history, first to last.

    Each step names the one it continues, so steps given up for a reload are left out.
    """
    steps = {r["step"]: r for r in spark.table(progress).collect()}
    kept, step = [], max(steps, default=None)
    while step is not None:
        kept.append(steps[step])
        step = steps[step]["continues"]
    return kept[::-1]


def dimension_history_incremental(
    spark: SparkSession,
    root: str,
    table: str = "dimension_1",
    codes=("code1", "code2"),
    hours_per_step: int = 24,
    space: Space | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Maintain ``table``'s code version history, ``hours_per_step`` hours at a time.

    The history is kept as closed versions, in a table partitioned by step, and
    the open version of every id, written as a new table each step.  Each step
    therefore touches the ids' open versions and the new hours only, never the
    whole history.  A step is recorded, with the loads it read, after both
    writes; a resumed run continues after the last recorded step.

    When an hour that is already in the history was loaded again, or appears
    only now, the run goes back to the last step before that hour and replays
    the hours from there.  ``hours_per_step=1`` stores the history after every
    hour; larger steps make a long catch-up faster.
    """
    codes = list(codes)
    space = space or open_space(spark, "dim_history")
    progress = space.table("history_progress")
    closed_table = space.table("closed_versions")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {progress} ({PROGRESS_SCHEMA}) USING parquet")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {closed_table} (id bigint, {', '.join(c + ' string' for c in codes)}, "
        f"valid_from string, valid_to string, hours bigint, step bigint) USING parquet PARTITIONED BY (step) "
        f"OPTIONS ('partitionOverwriteMode' = 'dynamic')"
    )
    rows = landing(spark, root, table)
    # One row per hour; load times as microseconds, which no time zone moves.
    latest = current_loads(rows).dropna().select(HOUR, F.unix_micros(LOADED_AT).alias("load"))
    loads = {r[HOUR]: r["load"] for r in latest.collect()}
    kept = _kept_steps(spark, progress)
    read = {hour: load for s in kept for hour, load in s["loads"].items()}
    changed = min((h for h in loads.keys() | read.keys() if loads.get(h) != read.get(h)), default=None)
    if changed is not None:
        kept = [s for s in kept if max(s["loads"]) < changed]
    last_hour = max(kept[-1]["loads"]) if kept else ""
    todo = sorted(h for h in loads if h > last_hour)
    step = spark.table(progress).agg(F.max("step").alias("step")).first()["step"]
    step = 0 if step is None else step + 1
    open_versions = spark.table(kept[-1]["open_versions"]) if kept else None
    for i in range(0, len(todo), hours_per_step)[:max_steps]:
        chunk_loads = {h: loads[h] for h in todo[i : i + hours_per_step]}
        is_current = F.lit(False)
        for hour, load in chunk_loads.items():
            is_current = is_current | ((F.col(HOUR) == hour) & (F.col(LOADED_AT) == F.timestamp_micros(F.lit(load))))
        chunk = _islands(code_pairs_per_hour(rows.where(is_current), codes), codes)
        closed, still_open = extend_history(open_versions, chunk, codes)
        view = f"hs_closed_{space.database}_{step}"
        closed.withColumn("step", F.lit(step).cast("bigint")).createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE TABLE {closed_table} PARTITION (step) SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
        open_name = space.table(f"open_versions_{step}")
        replace_table(still_open, open_name)
        record = (step, kept[-1]["step"] if kept else None, chunk_loads, open_name)
        recorded = spark.createDataFrame([record], PROGRESS_SCHEMA)
        recorded.write.insertInto(progress)
        kept.append(recorded.first())
        open_versions = spark.table(open_name)
        step += 1
    cols = ["id", *codes, "valid_from", "valid_to", "hours"]
    closed_all = spark.table(closed_table).where(F.col("step").isin([s["step"] for s in kept])).select(*cols)
    return closed_all if open_versions is None else closed_all.unionByName(open_versions.select(*cols))
