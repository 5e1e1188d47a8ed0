"""Run a job on your own files, or a query over a folder of datasets."""

from __future__ import annotations

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.commands import COMMANDS, FULL_OUTPUT_COMMANDS, CommandResult
from millrace.lake.versions import Version
from millrace.operators.quality import LoadResult
from millrace.plans.index import QUERIES
from millrace.scratch import scratch_scope
from millrace.sources.files import write_files


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("%", "%%")


# argparse settings for each job parameter. A parameter name has the same meaning in every job.
_ARGUMENT_SPECS = {
    "query": {
        "choices": QUERIES,
        "metavar": "query",
        "help": "\n".join(
            f"{name}: {_get_doc_summary(query)}" for name, query in QUERIES.items()
        ),
    },
    "data_dir": {"help": "folder that holds each dataset as <name>.parquet"},
    "statements": {
        "nargs": "+",
        "metavar": "statement",
        "help": "Spark SQL text, one statement per argument",
    },
    "source": {
        "help": "file or folder to read; Parquet unless the command says otherwise"
    },
    "csv_path": {
        "help": "delimited text to read, a file or a folder, with header lines"
    },
    "inbox": {"help": "folder of delivered files"},
    "folder": {"help": "folder of files to examine"},
    "pattern": {
        "help": "glob pattern that file names must match (default: %(default)s)"
    },
    "fmt": {"choices": ["parquet", "orc", "avro"], "help": "file format"},
    "source_format": {
        "help": "name of a Spark data source, such as csv, json, parquet, orc or avro"
    },
    "target_format": {"help": "name of a Spark data source"},
    "target": {"help": "folder to write"},
    "quarantine": {"help": "folder for the broken lines; it is replaced"},
    "mode": {
        "choices": ["errorifexists", "append", "overwrite"],
        "help": "what to do if the target exists",
    },
    "database": {"help": "name of a database in the session's catalog"},
    "location": {
        "help": "folder for the database, if it has to be created (default: in the warehouse)"
    },
    "table": {"help": "managed table, as database.name"},
    "replace": {"action": "store_true", "help": "replace the table if it exists"},
    "view": {"help": "name under which SQL sees the flights"},
    "miles": {
        "type": int,
        "help": "list flights longer than this (default: %(default)s)",
    },
    "table_path": {"help": "folder of the stored table"},
    "changes_table": {
        "help": "folder of a Parquet table to which changes are appended"
    },
    "checkpoint": {
        "help": "folder on shared storage in which the stream keeps its position"
    },
    "version": {"type": int, "help": "version number"},
    "since": {
        "type": int,
        "help": "list what happened after this version (default: %(default)s)",
    },
    "since_year": {"type": int, "help": "first year to clean (default: %(default)s)"},
    "key": {"help": "column that identifies a row"},
    "condition": {"help": "condition as Spark SQL text"},
    "evolve": {
        "action": "store_true",
        "help": "let new columns widen the table and absent ones be null",
    },
}


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text}")
    return name, value


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    """Add the job's parameters after ``spark`` as positional arguments, or as options if they have defaults."""
    signature = inspect.signature(job, eval_str=True)
    for name, parameter in list(signature.parameters.items())[1:]:
        spec = _ARGUMENT_SPECS.get(name, {})
        if parameter.kind is parameter.VAR_KEYWORD:
            help_text = (
                "option for Spark's reader, such as multiLine=true; may be repeated"
            )
            parser.add_argument(
                "--option",
                action="append",
                type=_parse_setting,
                metavar="NAME=VALUE",
                help=help_text,
            )
        elif parameter.default is parameter.empty:
            parser.add_argument(name, **spec)
        else:
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=parameter.default, **spec
            )
    if signature.return_annotation is DataFrame:
        group = parser.add_mutually_exclusive_group()
        group.add_argument(
            "--output",
            help="write all resulting rows to this new Parquet folder, and show none",
        )
        group.add_argument(
            "--all",
            action="store_true",
            help="print all resulting rows as CSV, not the first twenty",
        )
        group.add_argument(
            "--explain",
            action="store_true",
            help="do the job, but show the result's plan",
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_doc_summary(job),
            description=inspect.getdoc(job),
            formatter_class=argparse.RawTextHelpFormatter,
        )
        _add_arguments(subparser, job)
    return parser


def _report_result(
    result: CommandResult, output_path: str | None, explain: bool, print_all: bool
) -> None:
    if isinstance(result, Version):
        print(f"Current version: {result.number}")
    elif isinstance(result, LoadResult):
        print(
            f"Loaded {result.loaded.count()} rows and quarantined {result.quarantined.count()}"
        )
    elif output_path:
        write_files(result, output_path)
    elif explain:
        result.explain("formatted")
    elif print_all:
        writer = csv.writer(sys.stdout, lineterminator="\n")
        writer.writerow(result.columns)
        writer.writerows(result.toLocalIterator())
    elif result is not None:
        result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv``. On invalid arguments, exit with a usage message before starting Spark."""
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    options = dict(args.pop("option", None) or ())
    output_path = args.pop("output", None)
    explain = args.pop("explain", False)
    print_all = args.pop("all", False) or command in FULL_OUTPUT_COMMANDS
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"millrace {command}").getOrCreate()
    with scratch_scope():
        _report_result(
            COMMANDS[command](spark, **args, **options), output_path, explain, print_all
        )
    return 0
