"""Reports that combine the loan book with its change feed, which may be heavily skewed toward one loan."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
    year,
)

from millrace.functions.conditions import first_matching_label
from millrace.operators.changes import (
    drop_tombstones,
    merge_changes,
    get_latest_per_key,
)
from millrace.operators.joins import SideSize, join_on
from millrace.operators.ranking import with_next_value
from millrace.plans.loans.book import (
    BOOK_COLUMNS,
    LOAN_CHANGE_RULE,
    is_repaid,
    filter_updates,
)


def get_snapshot_as_of(
    loans: DataFrame, changes: DataFrame, as_of_time: datetime
) -> DataFrame:
    """Return the loans as of the wall-clock ``as_of_time``, each with its latest change timestamp at that point."""
    changes_to_apply = changes.filter(
        col("changed_at") <= lit(as_of_time.isoformat()).cast("timestamp_ntz")
    )
    merged = merge_changes(
        loans.select(*BOOK_COLUMNS), changes_to_apply, LOAN_CHANGE_RULE
    )
    return drop_tombstones(merged, LOAN_CHANGE_RULE).select(*BOOK_COLUMNS, "changed_at")


def build_validity_periods(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 loan history with inclusive ``valid_from`` and exclusive ``valid_to``.

    ``get_snapshot_as_of`` rebuilds a single point in time; this result can be filtered to any.
    ``valid_from`` is null for the initial loan book values, and ``valid_to`` is null for current
    values. A delete closes a period without opening a new one.
    """
    distinct_changes = changes.select(
        *BOOK_COLUMNS, *LOAN_CHANGE_RULE.stamps
    ).distinct()
    loan_versions = distinct_changes.unionByName(
        loans.select(*BOOK_COLUMNS), allowMissingColumns=True
    )
    periods = with_next_value(
        loan_versions,
        LOAN_CHANGE_RULE.keys,
        LOAN_CHANGE_RULE.order_by,
        "changed_at",
        next_as="valid_to",
    )
    is_nonempty_period = coalesce(col("changed_at") < col("valid_to"), lit(True))
    return drop_tombstones(periods.filter(is_nonempty_period), LOAN_CHANGE_RULE).select(
        *BOOK_COLUMNS, col("changed_at").alias("valid_from"), "valid_to"
    )


def summarize_repayment_by_vintage(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Count booked loans by issue year: total, repaid in the loan book, currently repaid and deleted."""
    latest_changes = get_latest_per_key(
        changes.select(*BOOK_COLUMNS, *LOAN_CHANGE_RULE.stamps),
        LOAN_CHANGE_RULE.keys,
        LOAN_CHANGE_RULE.order_by,
    )
    latest_status = latest_changes.select(
        "loan_id", "is_delete", is_repaid().alias("is_repaid_now")
    )
    is_repaid_now = when(col("is_delete").isNull(), is_repaid()).when(
        ~col("is_delete"), col("is_repaid_now")
    )
    return (
        loans.join(latest_status, "loan_id", "left")
        .groupBy(year("issued_on").alias("issue_year"))
        .agg(
            count("*").alias("n_loans"),
            count_if(is_repaid()).alias("n_repaid_in_book"),
            count_if(is_repaid_now).alias("n_repaid_now"),
            count_if("is_delete").alias("n_removed"),
        )
    )


def filter_changed_loans(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the loan book rows for loans with at least one change."""
    return loans.select(*BOOK_COLUMNS).join(
        changes.select("loan_id").distinct(), "loan_id", "left_semi"
    )


def reconcile_book_with_feed(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Return every loan in the loan book or change feed, with its change count and the paid amount on each side."""
    update_sort_key = when(~col("is_delete"), struct(*LOAN_CHANGE_RULE.order_by))
    feed = (
        changes.select("loan_id", "paid_cents", *LOAN_CHANGE_RULE.stamps)
        .distinct()
        .groupBy("loan_id")
        .agg(
            count("*").alias("n_changes"),
            max_by("paid_cents", update_sort_key).alias("feed_paid_cents"),
        )
    )
    book = loans.select(
        "loan_id",
        col("paid_cents").alias("book_paid_cents"),
        lit(True).alias("in_book"),
    )
    found_in = first_matching_label(
        {"book": col("n_changes").isNull(), "feed": col("in_book").isNull()},
        otherwise="both",
    )
    return (
        book.join(feed, "loan_id", "full")
        .select(
            "loan_id",
            found_in.alias("found_in"),
            "n_changes",
            "book_paid_cents",
            "feed_paid_cents",
        )
        .fillna({"n_changes": 0})
    )


def compute_payment_deltas(
    changes: DataFrame, loans: DataFrame, loans_size: SideSize = "large"
) -> DataFrame:
    """Join each update to its booked loan and subtract the booked paid amount from the updated amount."""
    updates = filter_updates(changes).select(
        "change_id", "loan_id", "changed_at", "paid_cents"
    )
    book_payments = loans.select("loan_id", col("paid_cents").alias("book_paid_cents"))
    payment_delta = (col("paid_cents") - col("book_paid_cents")).alias(
        "paid_since_cents"
    )
    joined = join_on(updates, book_payments, ["loan_id"], right_size=loans_size)
    return joined.select(*updates.columns, "book_paid_cents", payment_delta)
