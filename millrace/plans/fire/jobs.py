"""Jobs that ingest, clean and write dispatch records and publish the standard reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.operators.changes import get_latest_per_key
from millrace.operators.quality import LoadResult, load_with_quarantine
from millrace.plans.fire import reports
from millrace.sources import partitions
from millrace.sources.catalog import replace_table, require_table_absent, save_table
from millrace.sources.datasets import SCHEMAS
from millrace.sources.files import read_csv_with_schema, read_files, write_files

DUPLICATE_ENTRY_DISPOSITION = "Logged Twice"

_BY_YEAR_SCHEMA = f"{SCHEMAS['fire_calls']}, call_year INT"

STANDARD_REPORTS = {
    "summary": reports.summary,
    "non_medical_calls": reports.non_medical_calls,
    "slow_responses": reports.slow_responses,
    "call_timestamps": reports.timestamps,
    "call_types": reports.call_types,
    "call_years": reports.call_years,
    "top_call_types": reports.top_call_types,
}


def ingest(
    spark: SparkSession,
    csv_path: str,
    target: str,
    table: str,
    replace: bool = False,
    **csv_options,
) -> DataFrame:
    """Load a CSV export into a new Parquet directory and a managed table, and return the table.

    The job fails before writing anything if the directory exists, or if the table exists and
    ``replace`` is false. The CSV is parsed once; the table is populated from the Parquet copy.
    """
    if not replace:
        require_table_absent(spark, table)
    schema = SCHEMAS["fire_calls"]
    write_table = replace_table if replace else save_table
    write_files(read_csv_with_schema(spark, csv_path, schema, **csv_options), target)
    return write_table(read_files(spark, target, schema=schema), table)


def publish_reports(
    calls: DataFrame, output_dir: str, mode: str = "errorifexists"
) -> dict[str, DataFrame]:
    """Write each standard report to a Parquet directory named after it, and read the results back.

    Reports run concurrently so that one report's small final stage does not leave the cluster idle.
    The input is not cached because each report benefits from column pruning and predicate pushdown.
    """
    spark = calls.sparkSession

    def publish(name: str) -> DataFrame:
        report_df = STANDARD_REPORTS[name](calls)
        path = f"{output_dir}/{name}"
        write_files(report_df, path, mode=mode)
        return read_files(spark, path, schema=report_df.schema)

    with ThreadPoolExecutor(len(STANDARD_REPORTS)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(publish), name)
            for name in STANDARD_REPORTS
        }
    return {name: future.result() for name, future in futures.items()}


def write_latest_records(
    calls: DataFrame, path: str, mode: str = "errorifexists"
) -> LoadResult:
    """Write the latest record and the record count per ``row_id``, and quarantine rows with a null key.

    Exports repeat a dispatch as it is updated, so deduplication keeps the latest ``available_at``.
    Ties are broken by longest delay, then by disposition.
    """
    parsed_df = calls.withColumn("available_at", reports.available_at())
    has_key = col("row_id").isNotNull()
    order_cols = ["available_at", "delay", "call_final_disposition"]
    latest_df = get_latest_per_key(
        parsed_df.filter(has_key), ["row_id"], order_cols, count_as="n_copies"
    )
    combined_df = latest_df.unionByName(
        parsed_df.filter(~has_key), allowMissingColumns=True
    )
    return load_with_quarantine(combined_df, has_key, path, mode)


def write_partitioned_by_year(calls: DataFrame, path: str) -> None:
    """Write dispatches to a new Parquet directory partitioned by year. Invalid dates go to the null partition."""
    write_files(
        calls.withColumn("call_year", reports.call_year()),
        path,
        partition_by=["call_year"],
    )


def delete_double_entries(
    spark: SparkSession, table_path: str, since_year: int = 2021
) -> DataFrame:
    """Delete calls marked as duplicates, rewriting only the affected partitions, and return the remaining rows.

    Partitions before ``since_year`` are pruned from the scan. The next run completes an interrupted one.
    """
    is_duplicate = col("call_final_disposition") == DUPLICATE_ENTRY_DISPOSITION
    is_recent = col("call_year") >= since_year
    partitions.delete_where(
        spark, table_path, _BY_YEAR_SCHEMA, "call_year", is_recent & is_duplicate
    )
    return read_files(spark, table_path, schema=_BY_YEAR_SCHEMA)
