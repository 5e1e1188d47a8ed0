"""Keeping the loan book as a versioned table. Every job here can be run again after a stop."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, greatest, lit, struct

from millrace.functions.conditions import first_matching_label, is_true
from millrace.functions.numbers import sum_or_zero
from millrace.lake.audit import get_row_changes, summarize_versions
from millrace.lake.table import VersionedTable
from millrace.lake.versions import Version
from millrace.operators.changes import MergeSpec, drop_tombstones
from millrace.operators.columns import add_missing_columns
from millrace.operators.sets import union_all
from millrace.sources import filesystem
from millrace.sources.files import read_files
from millrace.sources.schemas import SchemaMismatchError

log = logging.getLogger(__name__)

BOOK_COLUMNS = ("loan_id", "state_code", "funded_cents", "paid_cents")

# Keep the latest change per loan by event time, regardless of arrival order; change_id breaks ties.
LOAN_CHANGE_RULE = MergeSpec(
    keys=("loan_id",), order_by=("changed_at", "change_id"), delete_flag="is_delete"
)


def is_repaid() -> Column:
    """Return whether the loan is fully repaid, or null if either amount is null."""
    return col("paid_cents") >= col("funded_cents")


def filter_updates(changes: DataFrame) -> DataFrame:
    """Return the change records that are not deletes."""
    return changes.filter(~col("is_delete"))


def convert(spark: SparkSession, source_path: str, table_path: str) -> VersionedTable:
    """Create a versioned table from Parquet files. Fails if the table already exists."""
    filesystem.require_disjoint_paths(spark, source_path, table_path)
    return VersionedTable.create(read_files(spark, source_path), table_path)


def create_book(loans: DataFrame, path: str) -> VersionedTable:
    """Create a versioned table from the columns of ``loans`` that the change feed maintains."""
    return VersionedTable.create(loans.select(*BOOK_COLUMNS), path)


def delete_repaid(table: VersionedTable) -> Version:
    """Delete fully repaid loans, keeping those with a null amount."""
    return table.delete_where(is_repaid())


def cap_overpayments(table: VersionedTable) -> Version:
    """Cap each loan's paid amount at its funded amount."""
    return table.update_where(
        col("paid_cents") > col("funded_cents"), {"paid_cents": col("funded_cents")}
    )


def upsert(table: VersionedTable, changes: DataFrame) -> DataFrame:
    """Upsert the non-delete records in ``changes`` as one version, and return all loans with their outcomes.

    The outcome is 'inserted', 'updated', or 'kept' for a loan with no matching update.
    """
    version = table.merge(filter_updates(changes), LOAN_CHANGE_RULE)
    existing = add_missing_columns(
        table.stored_rows(table.version(version.number - 1)), version.stamp_schema
    )
    # The ordering columns come first, so the greater struct is the newer state. Nulls sort lowest.
    state = struct(*LOAN_CHANGE_RULE.stamps, *BOOK_COLUMNS[1:])
    joined = existing.select("loan_id", state.alias("stored")).join(
        table.merged_changes([version]).select("loan_id", state.alias("update")),
        "loan_id",
        "full",
    )
    existed = col("stored").isNotNull() & ~is_true(col("stored.is_delete"))
    outcome = first_matching_label(
        {"kept": col("update").isNull(), "updated": existed}, otherwise="inserted"
    )
    loans = joined.select(
        "loan_id", greatest("stored", "update").alias("state"), outcome.alias("outcome")
    )
    return drop_tombstones(
        loans.select("loan_id", "state.*", "outcome"), LOAN_CHANGE_RULE
    ).select(*BOOK_COLUMNS, "outcome")


def append_with_schema_check(
    table: VersionedTable, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Append the named ``batches`` in order, rejecting any that do not match the table schema.

    Returns one row per batch: whether it was accepted, and the table's resulting row count and total paid amount.
    """
    results = []
    for batch_no, (name, batch_df) in enumerate(batches.items(), start=1):
        try:
            table.append(batch_df)
            accepted = True
        except SchemaMismatchError as exc:
            log.warning("refused the offer %s: %s", name, exc)
            accepted = False
        results.append(
            table.read().agg(
                lit(batch_no).alias("offer_no"),
                lit(name).alias("offer_name"),
                lit(accepted).alias("accepted"),
                count("*").alias("table_rows"),
                sum_or_zero("paid_cents").alias("table_paid_cents"),
            )
        )
    return union_all(results)


def merge_batches(table: VersionedTable, changes: DataFrame) -> Version:
    """Merge the unprocessed batches in ``changes``, committing one version per batch."""
    return table.merge_batches(changes, LOAN_CHANGE_RULE, "batch_no")


def merge_with_rollback(
    table: VersionedTable, changes: DataFrame, bad_batch: int
) -> Version:
    """Merge up to and including ``bad_batch``, roll that batch back, and merge the remaining batches."""
    current = merge_batches(table, changes.filter(col("batch_no") <= bad_batch))
    if current.batch == bad_batch:
        table.restore(current.number - 1)
    return merge_batches(table, changes.filter(col("batch_no") > bad_batch))


def read_with_last_change(table: VersionedTable) -> DataFrame:
    """Read the current loans with the ``changed_at`` and ``change_id`` of their latest change, if any."""
    return add_missing_columns(
        table.read(with_order=True), "changed_at TIMESTAMP_NTZ, change_id BIGINT"
    )


def read_after_batch(table: VersionedTable, batch_no: int) -> DataFrame:
    """Read the last snapshot before any batch greater than ``batch_no`` was merged."""
    later_merges = (
        version
        for version in table.history()
        if version.batch is not None and version.batch > batch_no
    )
    next_merge = next(later_merges, None)
    return table.read(next_merge.number - 1 if next_merge else None)


def summarize_batch_changes(table: VersionedTable) -> DataFrame:
    """Return the insert, update and delete counts and the resulting loan count for each merged batch."""
    merges = summarize_versions(table, LOAN_CHANGE_RULE.keys).filter(
        col("batch").isNotNull()
    )
    return merges.select(
        col("batch").cast("int").alias("batch_no"),
        "n_inserted",
        "n_updated",
        "n_deleted",
        col("n_rows").alias("n_loans"),
    )


def build_audit_trail(table: VersionedTable) -> DataFrame:
    """Return the loans inserted, updated or deleted in each version, with their before and after values."""
    value_columns = (
        col(f"{side}.{name}").alias(f"{name}_{side}")
        for name in BOOK_COLUMNS[1:]
        for side in ("before", "after")
    )
    loan_id = coalesce("after.loan_id", "before.loan_id").alias("loan_id")
    return get_row_changes(table, LOAN_CHANGE_RULE.keys).select(
        "version", loan_id, "change", *value_columns
    )


def append_to_history(history: VersionedTable, changes: DataFrame) -> Version:
    """Append updates to a history table, using schema evolution to add ``changed_at`` and ``pay_channel``."""
    return history.append(
        filter_updates(changes).select("changed_at", "pay_channel", *BOOK_COLUMNS),
        evolve=True,
    )
