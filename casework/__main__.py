"""Run one job over a folder of tables and write its result.

    python -m casework list
    python -m casework run case_dashboard --tables /data/casework --out /out/case_dashboard

``spark-submit -m casework ...`` works the same way on a cluster.  Jobs that
write tables of their own (loader, snapshot, reports, whole feed) put them in
the folder ``--tables-out`` and return a summary, which ``--out`` receives.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from casework.plans import queries


def jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(queries, inspect.isfunction)
            if fn.__module__ == queries.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="casework")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="folder to write the result to")
    run.add_argument("--tables-out", help="folder for the tables that the job itself writes")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}\t{doc[0] if doc else ''}")
        return 0
    if args.job not in jobs():
        parser.error(f"unknown job {args.job}")
    job, extra = jobs()[args.job], {}
    if args.tables_out:
        if "tables_out" not in inspect.signature(job).parameters:
            parser.error(f"{args.job} writes no tables of its own")
        extra["tables_out"] = args.tables_out
    from pyspark.sql import SparkSession
    spark = SparkSession.builder.appName(f"casework-{args.job}").getOrCreate()
    df = job(spark, args.tables, **extra)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
