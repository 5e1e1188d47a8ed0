"""Run a corpus query over a folder of datasets, and write its rows to a new Parquet folder."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from millrace.llm import queries
from millrace.scratch import scratch_scope
from millrace.sources.files import write_files

QUERIES = {
    name: f
    for name, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query named in ``argv``. Exits before starting Spark if the arguments are invalid."""
    parser = argparse.ArgumentParser(
        "millrace.llm",
        description=__doc__,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    query_help = "\n".join(
        f"{name}: {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
    parser.add_argument("query", choices=QUERIES, metavar="query", help=query_help)
    parser.add_argument(
        "data_dir", help="folder that holds each dataset as <name>.parquet"
    )
    parser.add_argument("output", help="folder to write")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"millrace {args.query}").getOrCreate()
    with scratch_scope():
        write_files(QUERIES[args.query](spark, args.data_dir), args.output)


if __name__ == "__main__":
    main()
