"""Run one job over a ledger root and write its result.

    python -m ledgerlens <job> <root> <output> [--format parquet|csv] [--param key=value ...]

The output folder must not exist yet.

Parameters are passed to the job as keyword arguments (dates as ``yyyy-MM-dd``).
``python -m ledgerlens --list`` prints the job names; ``--explain`` prints the job's
physical plan instead of running it (the output folder is then not needed).
"""

from __future__ import annotations

import argparse
import sys

from ledgerlens.jobs import JOBS
from ledgerlens.session import build_session
from ledgerlens.sources.tables import CSV_WRITE


def _value(text: str):
    try:
        return int(text)
    except ValueError:
        return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerlens", description="Run a ledger analytics job.")
    parser.add_argument("job", nargs="?", choices=sorted(JOBS))
    parser.add_argument("root", nargs="?", help="folder holding one dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], help="key=value passed to the job")
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    parser.add_argument("--explain", action="store_true", help="print the physical plan instead of running")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if not args.root or not (args.output or args.explain):
        parser.error("root and output are required")
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session(f"ledgerlens-{args.job}")
    result = JOBS[args.job](spark, args.root, **{k: _value(v) for k, v in params.items()})
    if args.explain:
        result.explain("formatted")
        return 0
    writer = result.write.mode("errorifexists")
    if args.format == "csv":
        writer.options(**CSV_WRITE).csv(args.output)
    else:
        writer.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
