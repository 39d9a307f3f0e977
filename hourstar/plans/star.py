"""Wide-table and summary jobs of the hourly star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.window import Window

from hourstar.functions.calendar import day_type, key_date
from hourstar.operators.dimensions import carried_snapshots
from hourstar.operators.star import flatten, star_dimensions, star_join, star_join_by_hour
from hourstar.operators.summaries import DEFAULT_METRICS, counts, totals
from hourstar.plans.common import StarLoads, default_hour, landing, wide_all_hours, wide_at, wide_for_hours
from hourstar.plans.jobs import Space, open_space
from hourstar.session import bounded_broadcast, new_space, stored
from hourstar.sources.landing import DIMENSIONS, FACT, HOUR, LOADED_AT
from hourstar.sources.warehouse import load_partitions, replace_table

CODE_1_KEYS = ("code1",)
DIM_1_KEYS = ("dim_1.code1", "dim_1.code2")
DIM_2_KEYS = ("dim_2.code1",)
DIM_3_KEYS = ("dim_3.code1",)
STRUCTS = ["dim_1", "dim_2", "dim_3"]


def _written(spark: SparkSession, df: DataFrame, name: str, space: Space | None) -> DataFrame:
    """``df`` as table ``name`` of ``space``, replacing it; without a space, of a new one."""
    table = (space or open_space(spark, name)).table(name)
    replace_table(df, table)
    return spark.table(table)


def build_wide_table(
    spark: SparkSession, root: str, hour: str | None = None, space: Space | None = None
) -> DataFrame:
    """Wide table of hour H (default: latest complete hour), replacing ``wide_table`` of ``space``."""
    hour = hour or default_hour(spark, root)
    return _written(spark, wide_at(spark, root, hour), "wide_table", space)


def wide_table_flat_export(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Wide table of hour H with every ``dim_k.f`` lifted to a column ``dim_k_f``."""
    hour = hour or default_hour(spark, root)
    return flatten(wide_at(spark, root, hour), STRUCTS)


def wide_table_all_hours(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Hour-partitioned wide table of every fact hour, written in one job.

    In a given ``space`` it replaces those hours of ``wide_table_hours``; an hour
    whose facts no longer find their dimensions becomes empty.
    """
    table = (space or open_space(spark, "wide_hours")).table("wide_table_hours")
    star = StarLoads(spark, root)
    load_partitions(spark, wide_for_hours(star, by_hour=True), table, hours=star.hours(FACT), keep_layout=True)
    stored = spark.table(table)
    return stored.select(HOUR, *[c for c in stored.columns if c != HOUR])


def _hour_summary(spark, root, hour, keys, name, space):
    hour = hour or default_hour(spark, root)
    return _written(spark, totals(wide_at(spark, root, hour), keys), name, space)


def semantic_code_1_totals(
    spark: SparkSession, root: str, hour: str | None = None, space: Space | None = None
) -> DataFrame:
    """Five fact metric sums per fact ``code1`` over the wide table of hour H."""
    return _hour_summary(spark, root, hour, CODE_1_KEYS, "semantic_code_1_totals", space)


def semantic_dim_1_code_1_2_totals(
    spark: SparkSession, root: str, hour: str | None = None, space: Space | None = None
) -> DataFrame:
    """Five fact metric sums per ``dim_1`` code pair over the wide table of hour H."""
    return _hour_summary(spark, root, hour, DIM_1_KEYS, "semantic_dim_1_code_1_totals", space)


def semantic_dim_2_code_1_totals(
    spark: SparkSession, root: str, hour: str | None = None, space: Space | None = None
) -> DataFrame:
    """Five fact metric sums per ``dim_2.code1`` over the wide table of hour H."""
    return _hour_summary(spark, root, hour, DIM_2_KEYS, "semantic_dim_2_code_1_2_totals", space)


def count_by_code_hour(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Wide-table rows per fact ``code1`` at hour H."""
    hour = hour or default_hour(spark, root)
    return counts(wide_at(spark, root, hour), CODE_1_KEYS)


def task_flow_star_counts(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Whole fact joined to whole ``dimension_1`` and ``dimension_2`` (no hour match),
    rows counted per fact ``code1``; the count table is written.

    Each fact row counts (rows of dimension_1 with its id_1) x (rows of dimension_2
    with its id_2).  Fact rows are first counted per (code1, id_1, id_2) and the
    dimensions per id, so the join never materialises the multiplied rows.  The
    combinations of one id can still be very many; the star join spreads them.
    """
    combinations = landing(spark, root, FACT).groupBy("code1", "id_1", "id_2").agg(F.count(F.lit(1)).alias("n"))
    per_id = [landing(spark, root, f"dimension_{k}").groupBy("id").agg(F.count(F.lit(1)).alias("n")) for k in (1, 2)]
    joined = star_join(stored(combinations, "key-combinations"), star_dimensions(per_id))
    counted = joined.groupBy("code1").agg(F.sum(F.col("n") * F.col("dim_1.n") * F.col("dim_2.n")).alias("row_count"))
    return _written(spark, counted, "code_counts", space)


def totals_history_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-hour fact metric sums per fact ``code1`` over every hour of the wide table."""
    return totals(wide_all_hours(spark, root), [HOUR, *CODE_1_KEYS])


def dim_1_code_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-hour fact metric sums per ``dim_1`` code pair."""
    return totals(wide_all_hours(spark, root), [HOUR, *DIM_1_KEYS])


def dim_2_code_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-hour fact metric sums per ``dim_2.code1``."""
    return totals(wide_all_hours(spark, root), [HOUR, *DIM_2_KEYS])


def dim_3_code_totals_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per-hour wide rows and fact metric sums per ``dim_3.code1``."""
    return totals(wide_all_hours(spark, root), [HOUR, *DIM_3_KEYS], row_count="wide_rows")


def daily_code_totals(spark: SparkSession, root: str) -> DataFrame:
    """Wide rows and fact metric sums per UTC calendar day and fact ``code1``."""
    wide = wide_all_hours(spark, root)
    return totals(wide, [key_date(F.col(HOUR)).alias("calendar_day"), "code1"], row_count="wide_rows")


def day_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday: hours, wide rows and fact metric sums per day type."""
    wide = wide_all_hours(spark, root).withColumn("day_type", day_type(key_date(F.col(HOUR))))
    sums = [F.sum(m).alias(f"total_{m}") for m in DEFAULT_METRICS]
    return wide.groupBy("day_type").agg(
        F.count_distinct(HOUR).alias("hours"), F.count(F.lit(1)).alias("wide_rows"), *sums
    )


def code_totals_hour_change(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Hour-over-hour change of each code's ``total_metric_1``.

    The previous hour of H is the preceding hour present in the wide table.  The
    history is written once, as ``code_totals_by_hour``, and read back.  The
    hour list is small, so the previous-hour map is built from it and joined to
    the history, rather than windowing the history per code.
    """
    history = totals(wide_all_hours(spark, root), [HOUR, "code1"], metrics=["metric_1"])
    history = _written(spark, history, "code_totals_by_hour", space)
    hours = history.select(HOUR).distinct()
    order = Window.orderBy(HOUR)
    prev = hours.select(HOUR, F.lag(HOUR).over(order).alias("prev_hour"))
    cur = history.join(bounded_broadcast(prev), HOUR).where(F.col("prev_hour").isNotNull())
    before = history.select(
        F.col(HOUR).alias("prev_hour"),
        F.col("code1").alias("prev_code1"),
        F.col("total_metric_1").alias("previous_total"),
    )
    joined = cur.join(
        before,
        (cur["prev_hour"] == before["prev_hour"]) & cur["code1"].eqNullSafe(before["prev_code1"]),
        "left",
    )
    return joined.select(
        cur[HOUR],
        cur["code1"],
        cur["total_metric_1"],
        F.col("previous_total"),
        (cur["total_metric_1"] - F.col("previous_total")).alias("change"),
    )


def dimension_totals_cube(spark: SparkSession, root: str) -> DataFrame:
    """Daily wide rows and metric sums for every subset of the three dimensions' ``code1``.

    Wide rows are first summed per day and all three codes; the subtotals come from those sums.
    """
    codes = [f"dim_{k}_code1" for k in (1, 2, 3)]
    day = key_date(F.col(HOUR)).alias("calendar_day")
    base = totals(wide_all_hours(spark, root), [day, *[f"dim_{k}.code1" for k in (1, 2, 3)]], row_count="wide_rows")
    subsets = [[c for i, c in enumerate(codes) if bits >> i & 1] for bits in range(8)]
    sums = ["wide_rows", *[f"total_{m}" for m in DEFAULT_METRICS]]
    cube = base.groupingSets([["calendar_day", *s] for s in subsets], "calendar_day", *codes).agg(
        *[(F.grouping(c) == 0).alias(f"by_dim_{k}") for k, c in enumerate(codes, start=1)], *[F.sum(s).alias(s) for s in sums]
    )
    return cube.select("calendar_day", "by_dim_1", "by_dim_2", "by_dim_3", *codes, *sums)


def summary_restatements(spark: SparkSession, root: str) -> DataFrame:
    """For hours loaded again: each code's totals from the first loads beside those from the current ones."""
    star = StarLoads(spark, root)
    loads = star.loads.groupBy("table_name", HOUR).agg(F.min(LOADED_AT).alias(LOADED_AT), F.max(LOADED_AT).alias("latest"))
    hours = sorted(r[HOUR] for r in loads.where(F.col(LOADED_AT) < F.col("latest")).select(HOUR).distinct().collect())
    first = wide_for_hours(star, hours, among=loads).withColumn("version", F.lit("first"))
    both = first.unionByName(wide_for_hours(star, hours).withColumn("version", F.lit("current")))
    versions = {v: F.col("version") == v for v in ("first", "current")}
    return both.groupBy(HOUR, "code1").agg(
        *[F.count_if(of).alias(f"{v}_rows") for v, of in versions.items()],
        *[F.sum(F.when(of, F.col(m))).alias(f"{v}_total_{m}") for v, of in versions.items() for m in DEFAULT_METRICS],
    )


def wide_table_carried_forward(spark: SparkSession, root: str, space: Space | None = None) -> DataFrame:
    """Hour-partitioned wide table in which an id missing from an hour's snapshot comes from its latest earlier one.

    ``dim_k_hour`` is the hour that the row of dimension k is from.
    """
    star = StarLoads(spark, root)
    fact = star.current(FACT).drop(LOADED_AT)
    dims = [
        carried_snapshots(star.current(d), fact.select(F.col(f"id_{k}").alias("id"), HOUR).dropna().distinct())
        for k, d in enumerate(DIMENSIONS, start=1)
    ]
    wide = star_join_by_hour(fact, star_dimensions(dims), star.sizes())
    wide = wide.select(
        *[F.col(s).dropFields("source_hour").alias(s) if s in STRUCTS else s for s in wide.columns],
        *[F.col(f"{s}.source_hour").alias(f"{s}_hour") for s in STRUCTS],
    )
    table = (space or open_space(spark, "wide_carried")).table("wide_table_carried_forward")
    load_partitions(spark, wide, table, hours=star.hours(FACT), keep_layout=True)
    stored = spark.table(table)
    return stored.select(HOUR, *[c for c in stored.columns if c != HOUR])


def totals_reconciliation(spark: SparkSession, root: str, hour: str | None = None) -> DataFrame:
    """Metric totals of the wide table of H against its three summaries.

    All four are computed in one pass over the wide table with grouping sets:
    each summary's groups come from its own grouping set, the wide table's
    totals from the empty set.
    """
    hour = hour or default_hour(spark, root)
    wide = wide_at(spark, root, hour).select(
        "code1",
        F.col("dim_1.code1").alias("dim_1_code1"),
        F.col("dim_1.code2").alias("dim_1_code2"),
        F.col("dim_2.code1").alias("dim_2_code1"),
        *DEFAULT_METRICS,
    )
    sets = {
        "code_1_totals": ["code1"],
        "dim_1_totals": ["dim_1_code1", "dim_1_code2"],
        "dim_2_totals": ["dim_2_code1"],
        "wide_table": [],
    }
    all_keys = ["code1", "dim_1_code1", "dim_1_code2", "dim_2_code1"]
    groups = wide.groupingSets(
        [[F.col(k) for k in keys] for keys in sets.values()], *all_keys
    ).agg(
        F.grouping_id(*all_keys).alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        *[F.sum(m).alias(f"t_{m}") for m in DEFAULT_METRICS],
    )
    def gid(keys):
        return sum(1 << (len(all_keys) - 1 - i) for i, k in enumerate(all_keys) if k not in keys)
    source = F.lit(None).cast("string")
    for name, keys in sets.items():
        source = F.when(F.col("gid") == gid(keys), F.lit(name)).otherwise(source)
    found = (
        groups.withColumn("source", source)
        .groupBy("source")
        .agg(
            F.when(F.col("source") == "wide_table", F.sum("rows"))
            .otherwise(F.count(F.lit(1)))
            .alias("group_count"),
            *[F.sum(f"t_{m}").alias(f"sum_metric_{i}") for i, m in enumerate(DEFAULT_METRICS, 1)],
        )
    )
    # An empty hour has no groups, yet each source keeps its row.
    names = spark.createDataFrame([(name,) for name in sets], "source string")
    return names.join(found, "source", "left").withColumn("group_count", F.coalesce("group_count", F.lit(0).cast("long")))


def fact_key_counts(spark: SparkSession, root: str, loads: StarLoads | None = None) -> DataFrame:
    """Current fact rows counted per hour and key combination ``(id_1, id_2, id_3)``,
    with ``m_k`` the number of same-hour rows of dimension k matching ``id_k``
    (NULL when none).

    The fact is reduced to key combinations before any join, and the dimensions
    to one row per hour and id, so fact rows are neither shuffled nor multiplied.
    The star join spreads the combinations of a hot id over several tasks.
    """
    loads = loads or StarLoads(spark, root)
    keys = [f"id_{k}" for k in (1, 2, 3)]
    combinations = loads.current(FACT).groupBy(HOUR, *keys).agg(F.count(F.lit(1)).alias("n"))
    per_id = [loads.current(d).groupBy(HOUR, "id").agg(F.count(F.lit(1)).alias("n")) for d in DIMENSIONS]
    joined = star_join(stored(combinations, "key-combinations"), star_dimensions(per_id), same_hour=True, how="left")
    return joined.select(HOUR, *keys, "n", *[F.col(f"dim_{k}.n").alias(f"m_{k}") for k in (1, 2, 3)])


def star_join_loss_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour: current fact rows, rows dropped for each dimension, rows kept and wide rows.

    Counts come from the fact reduced to key combinations.  The dropped fact rows
    are written to a quarantine table with their hour and the dimensions they
    miss; they are found by joining the fact with the dropped key combinations.
    """
    loads = StarLoads(spark, root)
    database, _ = new_space(spark, "join_loss")
    replace_table(fact_key_counts(spark, root, loads), f"{database}.fact_key_counts")
    keys = spark.table(f"{database}.fact_key_counts")
    missing = [F.col(f"m_{k}").isNull() for k in (1, 2, 3)]
    any_missing = missing[0] | missing[1] | missing[2]
    dropped_keys = keys.where(any_missing).select(
        F.col(HOUR).alias("__h"),
        *[F.col(f"id_{k}").alias(f"__k{k}") for k in (1, 2, 3)],
        F.filter(
            F.array(*[F.when(m, F.lit(f"dimension_{k}")) for k, m in enumerate(missing, start=1)]),
            lambda x: x.isNotNull(),
        ).alias("missing_dimensions"),
    )
    fact = loads.current(FACT).drop("loaded_at")
    on = (F.col(HOUR) == F.col("__h")) & F.col("id_1").eqNullSafe(F.col("__k1")) \
        & F.col("id_2").eqNullSafe(F.col("__k2")) & F.col("id_3").eqNullSafe(F.col("__k3"))
    dropped = fact.join(dropped_keys, on, "inner").drop("__h", "__k1", "__k2", "__k3")
    replace_table(dropped, f"{database}.dropped_fact_rows")
    kept = ~any_missing
    return keys.groupBy(HOUR).agg(
        F.sum("n").alias("fact_rows"),
        *[F.coalesce(F.sum(F.when(m, F.col("n"))), F.lit(0)).alias(f"no_dim_{k}") for k, m in enumerate(missing, start=1)],
        F.coalesce(F.sum(F.when(kept, F.col("n"))), F.lit(0)).alias("kept_rows"),
        F.coalesce(
            F.sum(F.when(kept, F.col("n") * F.col("m_1") * F.col("m_2") * F.col("m_3"))), F.lit(0)
        ).alias("wide_rows"),
    )


def unmatched_fact_keys(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys finding no dimension row in their own hour, per dimension and key.

    The fact is first counted per hour and key, so the anti-join works on key
    counts rather than fact rows and a hot key costs one row per hour.
    """
    loads = StarLoads(spark, root)
    fact = loads.current(FACT)
    parts = []
    for k, name in enumerate(DIMENSIONS, start=1):
        dim = loads.current(name).select(F.col(HOUR).alias("__h"), F.col("id").alias("__id"))
        keys = (
            fact.where(F.col(f"id_{k}").isNotNull())
            .groupBy(HOUR, F.col(f"id_{k}").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        unmatched = keys.join(
            dim.distinct(),
            (F.col(HOUR) == F.col("__h")) & (F.col("key_value") == F.col("__id")),
            "left_anti",
        )
        per_key = unmatched.groupBy("key_value").agg(
            F.sum("n").alias("fact_rows"), F.count(F.lit(1)).alias("hours")
        )
        known = dim.select(F.col("__id").alias("key_value")).distinct().withColumn("__known", F.lit(True))
        parts.append(
            per_key.join(known, "key_value", "left").select(
                F.lit(name).alias("dimension"),
                "key_value",
                "fact_rows",
                "hours",
                F.coalesce("__known", F.lit(False)).alias("known_elsewhere"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
