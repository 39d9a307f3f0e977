"""The run log of hourly loads: freshness, restarts, outcomes and reconciliation.

A run loads one table for one hour (``logical_date`` is the start of that hour)
and ends in ``success``, ``failed`` or ``running`` (stopped without an end).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


from hourstar.sources.landing import HOUR, LOADED_AT

SUCCESS = "success"
PAIR = ("table_name", HOUR)


def freshness(runs: DataFrame) -> DataFrame:
    """Per table and hour with a finished success: latest success end and its delay
    in whole seconds after the hour closed, successes and other runs."""
    ok = (F.col("state") == SUCCESS) & F.col("end_date").isNotNull()
    per_pair = runs.groupBy(*PAIR).agg(
        F.max(F.when(ok, F.col("end_date"))).alias("last_success_end"),
        F.min("logical_date").alias("logical_date"),
        F.count(F.when(ok, True)).alias("successes"),
        F.count(F.when(F.col("state") != SUCCESS, True)).alias("failed_runs"),
    )
    closed = F.unix_micros(F.col("logical_date")) + F.lit(3_600_000_000)
    delay = F.floor((F.unix_micros(F.col("last_success_end")) - closed) / F.lit(1_000_000))
    return per_pair.where(F.col("successes") > 0).select(
        *PAIR, "last_success_end", delay.cast("bigint").alias("delay_seconds"), "successes", "failed_runs"
    )


def unfinished_pairs(runs: DataFrame) -> DataFrame:
    """Table hours whose latest run (greatest start, then run id) did not succeed."""
    latest = F.max_by(F.struct("state", "run_id"), F.struct("start_date", "run_id"))
    per_pair = runs.groupBy(*PAIR).agg(latest.alias("last"), F.count(F.lit(1)).alias("attempts"))
    return per_pair.where(F.col("last.state") != SUCCESS).select(
        *PAIR,
        F.col("last.state").alias("last_state"),
        "attempts",
        F.col("last.run_id").alias("last_run_id"),
    )


def outcome_summary(runs: DataFrame) -> DataFrame:
    """Per table: runs by end state, retries, hours, reloaded hours and hours never loaded."""
    per_pair = runs.groupBy(*PAIR).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count(F.when(F.col("state") == SUCCESS, True)).alias("success"),
        F.count(F.when(F.col("state") == "failed", True)).alias("failed"),
        F.count(F.when(F.col("state") == "running", True)).alias("running"),
        F.count(F.when(F.col("try_number") > 1, True)).alias("retries"),
    )
    return per_pair.groupBy("table_name").agg(
        F.sum("runs").alias("runs"),
        F.sum("success").alias("success"),
        F.sum("failed").alias("failed"),
        F.sum("running").alias("running"),
        F.sum("retries").alias("retries"),
        F.count(F.lit(1)).alias("hours"),
        F.count(F.when(F.col("success") >= 2, True)).alias("reloaded_hours"),
        F.count(F.when(F.col("success") == 0, True)).alias("hours_without_success"),
    )


def reconcile(runs: DataFrame, loads: DataFrame) -> DataFrame:
    """Run log against landing loads per table and hour.

    ``loads`` has ``table_name, partition_time, loaded_at`` (one row per load).
    """
    run_side = runs.groupBy(*PAIR).agg(
        F.max(F.when(F.col("state") == SUCCESS, F.col("end_date"))).alias("last_success_end"),
        F.count(F.when(F.col("state") == SUCCESS, True)).alias("successes"),
    )
    load_side = loads.groupBy(*PAIR).agg(
        F.count_distinct(LOADED_AT).alias("landing_loads"),
        F.max(LOADED_AT).alias("current_loaded_at"),
    )
    both = run_side.join(load_side, list(PAIR), "full")
    has_success = F.coalesce(F.col("successes"), F.lit(0)) > 0
    has_landing = F.coalesce(F.col("landing_loads"), F.lit(0)) > 0
    status = (
        F.when(has_success & ~has_landing, "no_landing")
        .when(has_landing & ~has_success, "no_success")
        .when(~has_landing & ~has_success, "neither")
        .otherwise("ok")
    )
    return both.select(
        *PAIR,
        F.coalesce(F.col("landing_loads"), F.lit(0)).alias("landing_loads"),
        "current_loaded_at",
        "last_success_end",
        status.alias("status"),
    )


