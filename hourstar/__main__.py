"""Run a named job from the command line.

    python -m hourstar JOB ROOT [--hour YYYYMMDDHH] [--database NAME] [--config FILE] [--out PATH] [--show N]
    python -m hourstar --list

ROOT is a landing root (see :mod:`hourstar.plans`).  The result is written as
Parquet to ``--out`` (replacing it) or its first rows are printed.  Run it
where a SparkSession can be created (a cluster's Python environment, or
``spark-submit`` of a small script calling :func:`main`).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hourstar.plans import audit, dimensions, incremental, jobs, orders, profiles, runs, star
from hourstar.plans.config import read_config

MODULES = (audit, dimensions, incremental, jobs, orders, profiles, runs, star)


def job_table() -> dict:
    """Every public job ``(spark, root, ...)`` of the plans modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    table = job_table()
    parser = argparse.ArgumentParser(prog="python -m hourstar", description="Run an hourstar job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("root", nargs="?", help="landing root folder")
    parser.add_argument("--hour", help="hour key YYYYMMDDHH, for jobs that take one")
    parser.add_argument("--database", help="write the job's tables to this database, replacing them")
    parser.add_argument("--config", help="YAML or JSON file describing the star, for jobs that take a configuration")
    parser.add_argument("--out", help="write the result as Parquet here, replacing it")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name in sorted(table):
            doc = (inspect.getdoc(table[name]) or "").splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in table or not args.root:
        parser.error(f"unknown job or missing root: {args.job}")
    fn = table[args.job]
    kwargs = {}
    for option, parameter in (("hour", "hour"), ("database", "space"), ("config", "config")):
        if getattr(args, option) and parameter not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} takes no {option}")
    if args.hour:
        kwargs["hour"] = args.hour
    if args.config:
        kwargs["config"] = read_config(args.config)
    spark = (
        SparkSession.builder.appName(f"hourstar-{args.job}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.database:
        kwargs["space"] = jobs.named_space(spark, args.database)
    result = fn(spark, args.root, **kwargs)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
