"""Loan reports and jobs over a dataset directory. Each job uses a new table in the scratch directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.lake.table import VersionedTable
from millrace.plans.loans import book, model, reports
from millrace.plans.loans.book import BOOK_COLUMNS
from millrace.scratch import scratch_path
from millrace.sources.catalog import BucketSpec, create_scratch_database, replace_table
from millrace.sources.datasets import dataset_path, load


def _create_scratch_book(spark: SparkSession, data_dir: str) -> VersionedTable:
    return book.create_book(
        load(spark, data_dir, "loans"), scratch_path(spark, "loan-book")
    )


def _create_merged_book(spark: SparkSession, data_dir: str) -> VersionedTable:
    table = _create_scratch_book(spark, data_dir)
    book.merge_batches(table, load(spark, data_dir, "loan_changes"))
    return table


def loans_lake_convert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the loans into a versioned table and return its rows."""
    return book.convert(
        spark, dataset_path(data_dir, "loans"), scratch_path(spark, "loans")
    ).read()


def loans_delete_repaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete repaid loans and return the resulting loan book."""
    table = _create_scratch_book(spark, data_dir)
    return table.read(book.delete_repaid(table).number)


def loans_update_overpaid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap overpayments at the funded amount and return the resulting loan book."""
    table = _create_scratch_book(spark, data_dir)
    return table.read(book.cap_overpayments(table).number)


def loans_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all updates and return the loan book with each loan's upsert outcome."""
    return book.upsert(
        _create_scratch_book(spark, data_dir), load(spark, data_dir, "loan_changes")
    )


def loans_merge_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and return the loan book with each loan's latest change ID."""
    loans = book.read_with_last_change(_create_merged_book(spark, data_dir))
    return loans.select(*BOOK_COLUMNS, col("change_id").alias("last_change_id"))


def loans_version_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches, then read the loan book as of batch 3."""
    return book.read_after_batch(_create_merged_book(spark, data_dir), 3)


def loans_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches, rolling back batch 4 before continuing, and return the loan book."""
    table = _create_scratch_book(spark, data_dir)
    return table.read(
        book.merge_with_rollback(
            table, load(spark, data_dir, "loan_changes"), bad_batch=4
        ).number
    )


def loans_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the loans inserted, updated and deleted by each batch."""
    return book.summarize_batch_changes(_create_merged_book(spark, data_dir))


def loans_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the before and after values of the loans changed in each table version."""
    return book.build_audit_trail(_create_merged_book(spark, data_dir))


def loans_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all batches and compact the loan book so that reading it is a plain scan."""
    table = _create_merged_book(spark, data_dir)
    return table.read(table.compact().number)


def loans_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a loan history table and evolve its schema by appending updates with new columns."""
    loans = load(spark, data_dir, "loans").select(*BOOK_COLUMNS, "issued_on")
    history = VersionedTable.create(loans, scratch_path(spark, "loan-history"))
    return history.read(
        book.append_to_history(history, load(spark, data_dir, "loan_changes")).number
    )


def loans_as_of_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the loan snapshot as of 2024-03-15 00:00 from the change log."""
    loans = load(spark, data_dir, "loans")
    changes = load(spark, data_dir, "loan_changes")
    return reports.get_snapshot_as_of(loans, changes, datetime(2024, 3, 15))


def loan_validity_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each loan with its validity period (SCD Type 2)."""
    return reports.build_validity_periods(
        load(spark, data_dir, "loans"), load(spark, data_dir, "loan_changes")
    )


def loan_vintage_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize repayment by issue year, using a loan table bucketed for joins with the change feed."""
    buckets = BucketSpec("loan_id", int(spark.conf.get("spark.sql.shuffle.partitions")))
    loans = replace_table(
        load(spark, data_dir, "loans"),
        f"{create_scratch_database(spark, 'loans')}.loans",
        buckets,
    )
    return reports.summarize_repayment_by_vintage(
        loans, load(spark, data_dir, "loan_changes")
    )


def loans_with_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that appear in the change feed."""
    return reports.filter_changed_loans(
        load(spark, data_dir, "loans"), load(spark, data_dir, "loan_changes")
    )


def loans_feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loan book with the change feed, including unmatched loans from either side."""
    return reports.reconcile_book_with_feed(
        load(spark, data_dir, "loans"), load(spark, data_dir, "loan_changes")
    )


def loan_changes_with_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each update's paid amount with the amount in the loan book."""
    return reports.compute_payment_deltas(
        load(spark, data_dir, "loan_changes"), load(spark, data_dir, "loans")
    )


def loan_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict default probability for open and recent loans, training on those issued before 2022."""
    return model.predict_defaults(load(spark, data_dir, "loans"))
