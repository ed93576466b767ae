"""Command line: list the ready-to-run queries, or run one and save or show its result.

    python -m aerolens list
    python -m aerolens run city_ranking --data /data/air --show 10
    python -m aerolens run station_batch_averages --data /data/air --out /out/snap --format parquet
"""

from __future__ import annotations

import argparse
import inspect
import sys

from aerolens.plans import stream_queries, table_queries


def available() -> dict:
    """Every public ``(spark, data_dir)`` function of the query modules, by name."""
    found = {}
    for module in (table_queries, stream_queries):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                found[name] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="aerolens", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query")
    run.add_argument("query")
    run.add_argument("--data", required=True, help="folder holding readings, stations, landing_lines")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)

    queries = available()
    if args.command == "list":
        for name in sorted(queries):
            doc = (inspect.getdoc(queries[name]) or "").splitlines()
            print(name if not doc else f"{name}: {doc[0]}")
        return 0
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; see 'aerolens list'")

    from aerolens.session import build_session

    spark = build_session(args.master)
    result = queries[args.query](spark, args.data)
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.out)
        elif args.format == "json":
            writer.option("ignoreNullFields", False).json(args.out)
        else:
            writer.parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
