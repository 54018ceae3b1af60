"""Run one job from the command line, for example under ``spark-submit``.

    python -m tallystar province_monthly --root /data/feed --show 20
    spark-submit --py-files tallystar.zip tallystar/__main__.py warehouse_refresh --root /data/feed

The job reads ``case_staging``, ``case_catalog`` and ``feed_payloads`` below
``--root``. Jobs that publish write their tables and print what they
published; ``--output`` also writes the returned rows as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tallystar.plans import jobs


def available_jobs() -> dict:
    """Public functions of :mod:`tallystar.plans.jobs` taking (spark, root)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        if list(inspect.signature(fn).parameters) == ["spark", "root"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="tallystar", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry), help="job to run")
    parser.add_argument("--root", required=True, help="folder holding the feed tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="also write the result rows as Parquet to this path")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tallystar-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
