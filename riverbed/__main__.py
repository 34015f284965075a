"""Command line: list the batch jobs or run one against a data folder.

    python -m riverbed list
    python -m riverbed run local_spend_by_gender --data /data/shop --show 20
    python -m riverbed run verse_tokens --data /data/shop --out /data/out/tokens --master local[8]
"""

from __future__ import annotations

import argparse
import sys

from riverbed.catalog import batch_jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="riverbed")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list batch jobs")
    run = sub.add_parser("run", help="run one batch job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as parquet here")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master; default: from spark-submit")
    args = parser.parse_args(argv)
    jobs = batch_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            print(f"{name:34s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; try 'list'", file=sys.stderr)
        return 2
    from riverbed.session import build_session
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
