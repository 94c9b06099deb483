"""Command line: run one job over a folder of source tables.

    python -m railtrace eta_features /data/rail --output /data/out/eta
    python -m railtrace --list

Without ``--output`` the first rows are printed. With ``--master`` a local
session is built; otherwise the session comes from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from railtrace.jobs import archives, feed, features, line_feed, monitoring, profiles, streams, training, visits
from railtrace.session import build_session, prepare

JOB_MODULES = [visits, features, profiles, training, monitoring, feed, line_feed, archives, streams]


def available_jobs() -> dict:
    """Public job functions taking (spark, tables_dir), by name."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "tables_dir"] and sig.return_annotation in ("DataFrame", DataFrame):
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railtrace", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--master", help="build a session on this master (e.g. local[8])")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name}: {(jobs[name].__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir: {args.job}")
    spark = build_session(args.master) if args.master else prepare(SparkSession.builder.getOrCreate())
    result = jobs[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
