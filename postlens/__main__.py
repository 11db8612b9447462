"""Command line: run a postlens report or job over a tables folder.

    python -m postlens list
    python -m postlens run viral_timing /data/tables [--show 20] [--out /data/out/viral_timing]

``run`` executes the named report over the folder; with ``--out`` the
result is written as Parquet, otherwise the first rows are shown.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postlens.plans import advice, collection, drift, jobs, loading, placement, reports, segmentation
from postlens.session import build_session


def available() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public (spark, tables_dir) report and job, by name."""
    found = {}
    for module in (reports, collection, jobs, segmentation, loading, drift, placement, advice):
        for name in dir(module):
            value = getattr(module, name)
            if name.startswith("_") or not callable(value) or getattr(value, "__module__", "") != module.__name__:
                continue
            params = [p for p in getattr(value, "__annotations__", {}) if p != "return"]
            if params == ["spark", "tables_dir"]:
                found[name] = value
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="postlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the reports and jobs")
    run = sub.add_parser("run", help="run a report or job over a tables folder")
    run.add_argument("name")
    run.add_argument("tables_dir")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--out", default=None, help="write the result as Parquet here (replacing it)")
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in available():
            print(name)
        return
    spark = build_session(master=args.master)
    try:
        result = available()[args.name](spark, args.tables_dir)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
