"""Run one job over a feed folder: ``python -m feedrecon <job> <feed-folder> [--output PATH]``.

With ``--output`` the result is written as Parquet (or CSV with ``--format csv``); otherwise its
row count and first rows are printed. Two more jobs keep a store between runs: ``update_store`` adds
the new deliveries to the folder given by ``--store``, and ``query_store`` runs SQL over it. Works
the same under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from pathlib import Path

from pyspark.sql import SparkSession

from feedrecon.plans import jobs
from feedrecon.plans.lasting import query_store, update_store
from feedrecon.session import apply_recommended_conf
from feedrecon.sources.tables import read_feeds


def available_jobs() -> dict:
    """Every public job function of ``feedrecon.plans.jobs`` taking ``(spark, folder)``."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "folder"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = available_jobs()
    parser = argparse.ArgumentParser(prog="feedrecon", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted([*registry, "update_store", "query_store"]))
    parser.add_argument("folder", help="feed folder with feed_files, <source>_lines, source_specs, key_pairs")
    parser.add_argument("--store", help="folder of the store, for update_store and query_store")
    parser.add_argument("--sql-file", help="file with the SQL for query_store (default: gap counts)")
    parser.add_argument("--output", help="write the result here instead of printing a preview")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)
    if args.job not in registry and not args.store:
        parser.error(f"{args.job} needs --store")

    spark = SparkSession.builder.appName(f"feedrecon-{args.job}").getOrCreate()
    apply_recommended_conf(spark)
    if args.job == "update_store":
        result = update_store(spark, read_feeds(spark, args.folder), args.store)
    elif args.job == "query_store":
        text = Path(args.sql_file).read_text() if args.sql_file else None
        result = query_store(spark, read_feeds(spark, args.folder), args.store, text)
    else:
        result = registry[args.job](spark, args.folder)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer.option("header", True).csv(args.output)
        else:
            writer.parquet(args.output)
    else:
        print(f"{args.job}: {result.count()} rows")
        result.show(20, truncate=60)
    return 0


if __name__ == "__main__":
    sys.exit(main())
