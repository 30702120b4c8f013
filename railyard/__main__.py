"""Command line: run one job over a folder of landed tables and write its result.

    python -m railyard fact_services /data/landed /warehouse/core/fact_services
    python -m railyard --list
"""

from __future__ import annotations

import argparse
import inspect

from railyard import jobs
from railyard.session import build_session


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    args = parser.parse_args(argv)
    table = available()
    if args.list or not args.job:
        for name, fn in sorted(table.items()):
            print(f"{name:32s} {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data folder")
    spark = build_session(f"railyard-{args.job}", master=args.master)
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
