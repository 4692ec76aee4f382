"""Command line: run one query over a folder of tables and show or write the result.

    python -m garpscan screen --data /path/to/tables --as-of 2024-08-14
    python -m garpscan backtest_screen_runs --data /path/to/tables --out /path/out --format parquet
    python -m garpscan --list
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from garpscan.plans.queries import ALL
from garpscan.session import local_session
from garpscan.sources.sinks import write_results


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="garpscan", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    parser.add_argument("--data", help="folder holding <table>.parquet inputs")
    parser.add_argument("--as-of", help="screen date yyyy-MM-dd, for queries that take one")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", help="output format for --out")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", default=None, help="Spark master; default local[*]")
    args = parser.parse_args(argv)

    if args.list or not args.query:
        for name, fn in sorted(ALL.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.query not in ALL:
        parser.error(f"unknown query {args.query!r}")
    if not args.data:
        parser.error("--data is required")

    spark = local_session(master=args.master or "local[*]")
    fn = ALL[args.query]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = dt.date.fromisoformat(args.as_of)
    df = fn(spark, args.data, **kwargs)
    if args.out:
        write_results(df, args.out, args.format)
    else:
        df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
