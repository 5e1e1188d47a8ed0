"""Registry of CLI commands and the jobs they run.

Most commands call library jobs directly. The wrappers here adapt jobs that take DataFrames or return
something other than a DataFrame. The first line of a docstring is the command's summary in ``--help``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.cubes import cube
from millrace.functions.user import register_scalar_udf
from millrace.lake.audit import get_row_changes
from millrace.lake.table import VersionedTable
from millrace.lake.versions import Version
from millrace.operators.quality import LoadResult, profile_columns
from millrace.plans.blogs import posts
from millrace.plans.candy import reports as candy
from millrace.plans.feeds.inference import examine_inbox
from millrace.plans.fire import jobs as fire
from millrace.plans.flights import feed as flight_feed
from millrace.plans.flights import jobs as flights
from millrace.plans.flights.airports import read_airports_tsv
from millrace.plans.flights.listings import long_distance_from_view
from millrace.plans.index import QUERIES
from millrace.plans.loans import book
from millrace.plans.pictures import inventory
from millrace.plans.routes import jobs as routes
from millrace.sources import catalog
from millrace.sources.datasets import SCHEMAS, register_dataset_views
from millrace.sources.files import read_files, write_files
from millrace.streaming import flights as flight_streams
from millrace.streaming import loans as loan_streams

CommandResult = DataFrame | LoadResult | Version | None

# These commands produce human-readable reports, so their output is printed in full.
FULL_OUTPUT_COMMANDS = ("candy-counts",)


def run_query(spark: SparkSession, query: str, data_dir: str) -> DataFrame:
    """Run a named query over a folder of datasets."""
    return QUERIES[query](spark, data_dir)


def run_sql(spark: SparkSession, statements: Sequence[str], data_dir: str) -> DataFrame:
    """Run SQL statements in one session, with a folder's datasets registered as views and a ``cubed`` UDF.

    Returns the last result set; earlier result sets are printed.
    """
    register_dataset_views(spark, data_dir)
    register_scalar_udf(spark, "cubed", cube, "bigint")
    result_df = spark.sql(statements[0])
    for statement in statements[1:]:
        if (statement_df := spark.sql(statement)).columns:
            if result_df.columns:
                result_df.show()
            result_df = statement_df
    return result_df


def convert(
    spark: SparkSession,
    source: str,
    source_format: str,
    target: str,
    target_format: str,
    **options,
) -> None:
    """Convert files to any format available in the session and write them to a new folder."""
    write_files(
        read_files(spark, source, source_format, **options), target, target_format
    )


def profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile Parquet files, counting missing, blank and distinct values per column."""
    return profile_columns(read_files(spark, source))


def candy_counts(spark: SparkSession, csv_path: str, **csv_options) -> DataFrame:
    """Report candy totals by state and color, for all states and for CA."""
    totals = candy.compute_candy_totals(
        candy.read_candy_csv(spark, csv_path, **csv_options)
    )
    print(f"All states: {totals.all_states.count()} rows")
    return totals.combined()


def blogs_check(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Load blog posts, quarantining those with missing required fields."""
    return posts.load_valid_posts(read_files(spark, source), target)


def fire_reports(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write all standard fire-call reports to new folders, and show the summary."""
    return fire.publish_reports(read_files(spark, source), target)["summary"]


def fire_latest(spark: SparkSession, source: str, target: str) -> LoadResult:
    """Write the latest record for each dispatch, and quarantine rows without an id."""
    return fire.write_latest_records(read_files(spark, source), target)


def fire_store_by_year(spark: SparkSession, source: str, table_path: str) -> None:
    """Write dispatches to a new Parquet table partitioned by year."""
    fire.write_partitioned_by_year(read_files(spark, source), table_path)


def flights_external(
    spark: SparkSession, csv_path: str, target: str, database: str, **csv_options
) -> DataFrame:
    """Register flights as external tables, in place and as a copy, and show the control totals of both."""
    catalog.create_database(spark, database)
    return flights.compute_control_totals(
        flights.register_external_tables(
            spark, csv_path, target, database, **csv_options
        )
    )


def routes_csv(spark: SparkSession, inbox: str, target: str) -> DataFrame:
    """Republish the route summary CSV files that have no malformed lines, and show the rejected files."""
    return routes.republish_csv(spark, inbox, target).refused_files


def lake_convert(spark: SparkSession, source: str, table_path: str) -> Version:
    """Make Parquet files the first version of a new versioned table."""
    return book.convert(spark, source, table_path).version()


def lake_read(
    spark: SparkSession, table_path: str, version: int | None = None
) -> DataFrame:
    """Read a versioned table as it is now, or as it was at an earlier version."""
    return VersionedTable(spark, table_path).read(version)


def lake_history(spark: SparkSession, table_path: str) -> None:
    """List the versions of a versioned table."""
    for version in VersionedTable(spark, table_path).history():
        print(
            version.number,
            version.operation,
            "" if version.batch is None else f"batch {version.batch}",
        )


def lake_changes(
    spark: SparkSession, table_path: str, key: str, since: int = 0
) -> DataFrame:
    """List the rows inserted, updated and deleted in each version of a table."""
    return get_row_changes(VersionedTable(spark, table_path), [key], since)


def lake_append(
    spark: SparkSession, source: str, table_path: str, evolve: bool = False
) -> Version:
    """Append Parquet files to a versioned table, refusing them if their columns do not fit."""
    return VersionedTable(spark, table_path).append(read_files(spark, source), evolve)


def lake_delete(spark: SparkSession, table_path: str, condition: str) -> Version:
    """Delete the rows of a versioned table that meet a condition."""
    return VersionedTable(spark, table_path).delete_where(condition)


def lake_restore(spark: SparkSession, table_path: str, version: int) -> Version:
    """Roll a versioned table back, by publishing an earlier version's rows as a new version."""
    return VersionedTable(spark, table_path).restore(version)


def lake_compact(spark: SparkSession, table_path: str) -> Version:
    """Fold the merged changes and the appends of a versioned table into one set of files."""
    return VersionedTable(spark, table_path).compact()


def _read_loan_changes(spark: SparkSession, source: str) -> DataFrame:
    return read_files(spark, source, schema=SCHEMAS["loan_changes"])


def loans_create(spark: SparkSession, source: str, table_path: str) -> Version:
    """Create a loan book from Parquet files of loans, with the columns that the change feed maintains."""
    return book.create_book(read_files(spark, source), table_path).version()


def loans_merge(spark: SparkSession, source: str, table_path: str) -> Version:
    """Merge unprocessed change feed batches into a loan book."""
    return book.merge_batches(
        VersionedTable(spark, table_path), _read_loan_changes(spark, source)
    )


def loans_upsert(spark: SparkSession, source: str, table_path: str) -> DataFrame:
    """Upsert change feed updates into a loan book, and show the outcome for each loan."""
    return book.upsert(
        VersionedTable(spark, table_path), _read_loan_changes(spark, source)
    )


def loans_delete_repaid(spark: SparkSession, table_path: str) -> Version:
    """Delete repaid loans from a loan book."""
    return book.delete_repaid(VersionedTable(spark, table_path))


def loans_cap_overpayments(spark: SparkSession, table_path: str) -> Version:
    """Cap each loan's paid amount at its funded amount."""
    return book.cap_overpayments(VersionedTable(spark, table_path))


COMMANDS: dict[str, Callable[..., CommandResult]] = {
    "query": run_query,
    "sql": run_sql,
    "convert": convert,
    "profile": profile,
    "describe-database": catalog.describe_database,
    "examine-inbox": examine_inbox,
    "candy-counts": candy_counts,
    "blogs-check": blogs_check,
    "fire-ingest": fire.ingest,
    "fire-reports": fire_reports,
    "fire-latest": fire_latest,
    "fire-store-by-year": fire_store_by_year,
    "fire-delete-doubles": fire.delete_double_entries,
    "airports-read": read_airports_tsv,
    "flights-bands": flights.label_delay_bands,
    "flights-load": flights.load_managed_table,
    "flights-external": flights_external,
    "flights-rank-routes": flights.rank_routes,
    "flights-long-distance": long_distance_from_view,
    "flights-feed": flight_feed.ingest,
    "flights-feed-quality": flight_feed.delay_quality,
    "routes-republish": routes.republish,
    "routes-parquet": routes.republish_with_table,
    "routes-avro": routes.read_avro,
    "routes-json": routes.republish_json,
    "routes-csv": routes_csv,
    "routes-csv-strict": routes.read_csv_strictly,
    "picture-sizes": inventory.picture_sizes,
    "file-checksums": inventory.file_checksums,
    "lake-convert": lake_convert,
    "lake-read": lake_read,
    "lake-history": lake_history,
    "lake-changes": lake_changes,
    "lake-append": lake_append,
    "lake-delete": lake_delete,
    "lake-restore": lake_restore,
    "lake-compact": lake_compact,
    "loans-create": loans_create,
    "loans-merge": loans_merge,
    "loans-upsert": loans_upsert,
    "loans-delete-repaid": loans_delete_repaid,
    "loans-cap-overpayments": loans_cap_overpayments,
    "stream-loan-changes": loan_streams.ingest_changes,
    "stream-loan-merge": loan_streams.merge_into_book,
    "stream-state-totals": loan_streams.keep_state_totals,
    "stream-daily-activity": loan_streams.keep_daily_activity,
    "stream-route-totals": flight_streams.keep_route_totals,
}
