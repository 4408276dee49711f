"""Run one named query over a folder of tables and print its rows.

    python -m logtally <query> <tables_dir> [--rows N] [--out PATH]

``--out`` writes the whole result as parquet instead of printing it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logtally.plans import clicks, jdbc, logs, offsets, streams, totals, training, words

MODULES = (logs, offsets, totals, jdbc, words, clicks, training, streams)


def find_query(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logtally", description=__doc__.splitlines()[0])
    parser.add_argument("query")
    parser.add_argument("tables_dir")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--out")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"logtally-{args.query}")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    df = find_query(args.query)(spark, args.tables_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
