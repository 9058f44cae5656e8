"""Command line: run a named query over a folder of stored tables and write its result.

    python -m tarmac list
    python -m tarmac run hourly_weather --tables /data/tables --out /data/out/hourly_weather
    python -m tarmac run clean_flights --tables /data/tables --out /data/out/flights --format csv
"""

from __future__ import annotations

import argparse
import inspect

from tarmac import queries
from tarmac.session import build_session


def _names() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(queries, inspect.isfunction)
                  if not n.startswith("_") and f.__module__ == queries.__name__)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="tarmac")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list", help="list the named queries")
    run = sub.add_parser("run", help="run a query and write its result")
    run.add_argument("name", choices=_names())
    run.add_argument("--tables", required=True, help="folder with one <table>.parquet per table")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.cmd == "list":
        for n in _names():
            print(n)
        return
    spark = build_session(f"tarmac-{args.name}", master=args.master)
    df = getattr(queries, args.name)(spark, args.tables)
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        getattr(writer, args.format)(args.out)


if __name__ == "__main__":
    main()
