"""Command line: run one named job over a data folder and write or show its result.

    python -m adlens list
    python -m adlens run region_report --data /data/adlog --out /out/region --format json --mode append
    python -m adlens run carrier_report --data /data/adlog --show 20
"""

from __future__ import annotations

import argparse
import inspect
import sys

from adlens.plans import approx, cleaning, geo, identity, ingest, reports, streams, tags

_MODULES = [reports, geo, tags, identity, ingest, cleaning, approx, streams]


def jobs() -> dict[str, object]:
    """Every public job ``f(spark, base_dir) -> DataFrame`` defined in the plan modules."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "base_dir"] and sig.return_annotation in ("DataFrame", "DataFrame | None"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the Parquet tables")
    run.add_argument("--out", help="output path; without it the result is shown")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    run.add_argument("--mode", default="errorifexists", choices=["append", "overwrite", "errorifexists", "ignore"])
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    table = jobs()
    if args.command == "list":
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in table:
        print(f"unknown job {args.job!r}; try 'python -m adlens list'", file=sys.stderr)
        return 2

    from pyspark.sql import SparkSession

    from adlens.session import RECOMMENDED_CONF
    builder = SparkSession.builder.appName(f"adlens-{args.job}")
    if args.master:
        builder = builder.master(args.master)
        for k, v in RECOMMENDED_CONF.items():
            builder = builder.config(k, v)
    spark = builder.getOrCreate()
    result = table[args.job](spark, args.data)
    if args.out:
        result.write.mode(args.mode).format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
