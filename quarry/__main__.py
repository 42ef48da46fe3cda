"""Command line: ``python -m quarry list``, ``run JOB TABLES OUTPUT`` or ``files RUN INPUT... OUTPUT``.

``run`` reads the input tables from the folder TABLES (``{name}.parquet``), runs the job
and writes its result to OUTPUT as Parquet (or JSON lines with ``--format json``).

``files`` reads raw files (text, logs, CSV, Avro), writes the run's own output format to OUTPUT and prints
its counters. An INPUT may be several paths joined by commas; ``vin_report`` and
``vin_report_from_log`` take two, sessions or log first and impressions second.
Neither command replaces an output that exists.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from quarry.plans import exports
from quarry.plans.catalog import jobs
from quarry.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs, and the runs over raw files")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("tables", help="folder holding the input tables as {name}.parquet")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--master", default=None)
    files = sub.add_parser("files", help="run one job from raw files to its written output")
    files.add_argument("name")
    files.add_argument("inputs", nargs="+", help="an input for each kind of file that the run reads")
    files.add_argument("output")
    files.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    catalog, from_files = jobs(), exports.runs()
    if args.command == "list":
        for name, fn in (catalog | {f"files {name}": fn for name, fn in from_files.items()}).items():
            summary = " ".join((fn.__doc__ or "").strip().split("\n\n")[0].split())
            print(f"{name}: {summary}")
        return 0
    if args.command == "files":
        if args.name not in from_files:
            parser.error(f"unknown run {args.name!r}; see 'python -m quarry list'")
        run_files = from_files[args.name]
        wanted = [*inspect.signature(run_files).parameters].index("output") - 1
        if len(args.inputs) != wanted:
            parser.error(f"{args.name} takes {wanted} input(s); join paths of one kind by commas")
        spark = build_session(master=args.master, app_name=f"quarry-{args.name}")
        print(json.dumps(run_files(spark, *args.inputs, args.output) or {}))
        return 0
    if args.job not in catalog:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")
    spark = build_session(master=args.master, app_name=f"quarry-{args.job}")
    catalog[args.job](spark, args.tables).write.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
