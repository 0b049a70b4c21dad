"""Run one named job over a folder of input tables.

    spark-submit --py-files shelfline.zip shelfline/cli.py search_term_page /data/shop --show 10
    python -m shelfline.cli rollup_merge /data/shop --out /data/out/rollup

(``shelfline.zip`` is the package zipped, ``zip -r shelfline.zip shelfline``.)

The session comes from the environment (``spark-submit`` settings or a local
session); ``spark.checkpoint.dir`` must name shared storage for jobs that
store tables.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfline.plans import catalog, erasure, events, index, nightly, reload, reviews, search, shoppers, stock
from shelfline.streaming import jobs as streams

_MODULES = (search, index, catalog, stock, shoppers, reviews, events, reload, nightly, erasure, streams)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the form ``job(spark, root) -> DataFrame``."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            required = [p.name for p in signature.parameters.values() if p.default is inspect.Parameter.empty]
            if required == ["spark", "root"] and signature.return_annotation in (DataFrame, "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("root", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"shelfline-{args.job}")
    if not args.ui:
        builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = registry[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
