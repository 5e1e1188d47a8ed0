"""Expected results of the loan queries, as DuckDB SQL."""

_BOOK_COLUMNS = "loan_id, state_code, funded_cents, paid_cents"


def book_snapshot_sql(condition: str) -> str:
    """Build a subquery that applies the changes matching ``condition`` and returns each loan with its latest change."""
    return f"""(
    WITH newest AS (
        FROM loan_changes WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY changed_at DESC, change_id DESC) = 1
    )
    SELECT {_BOOK_COLUMNS}, changed_at, change_id FROM newest WHERE NOT is_delete
    UNION ALL
    SELECT {_BOOK_COLUMNS}, NULL, NULL FROM loans ANTI JOIN newest USING (loan_id)
    )"""


LOANS_LAKE_CONVERT_JOB = "SELECT * FROM loans"

LOANS_DELETE_REPAID = (
    f"SELECT {_BOOK_COLUMNS} FROM loans WHERE (paid_cents >= funded_cents) IS NOT TRUE"
)

LOANS_UPDATE_OVERPAID = """
SELECT loan_id, state_code, funded_cents, if(paid_cents > funded_cents, funded_cents, paid_cents) AS paid_cents
FROM loans
"""

LOANS_UPSERT = f"""
SELECT {_BOOK_COLUMNS},
       CASE WHEN change_id IS NULL THEN 'kept'
            WHEN loan_id IN (SELECT loan_id FROM loans) THEN 'updated' ELSE 'inserted' END AS outcome
FROM {book_snapshot_sql("NOT is_delete")}
"""

LOANS_MERGE_BATCHES = f"SELECT {_BOOK_COLUMNS}, change_id AS last_change_id FROM {book_snapshot_sql('true')}"

LOANS_VERSION_READ = f"SELECT {_BOOK_COLUMNS} FROM {book_snapshot_sql('batch_no <= 3')}"

LOANS_ROLLBACK = f"SELECT {_BOOK_COLUMNS} FROM {book_snapshot_sql('batch_no <> 4')}"

LOANS_COMPACTION = f"SELECT {_BOOK_COLUMNS} FROM {book_snapshot_sql('true')}"

LOANS_SCHEMA_EVOLUTION = f"""
SELECT {_BOOK_COLUMNS}, issued_on FROM loans
UNION ALL BY NAME
SELECT {_BOOK_COLUMNS}, changed_at, pay_channel FROM loan_changes WHERE NOT is_delete
"""

LOANS_AS_OF_TIME = f"""SELECT {_BOOK_COLUMNS}, changed_at FROM {book_snapshot_sql("changed_at <= TIMESTAMP '2024-03-15'")}"""

LOAN_VALIDITY_PERIODS = f"""
SELECT {_BOOK_COLUMNS}, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY loan_id ORDER BY changed_at NULLS FIRST, change_id) AS valid_to
FROM (
    SELECT {_BOOK_COLUMNS}, changed_at, change_id, is_delete FROM loan_changes
    UNION ALL
    SELECT {_BOOK_COLUMNS}, NULL, NULL, false FROM loans
)
QUALIFY NOT is_delete AND (valid_from = valid_to) IS NOT TRUE
"""

LOAN_VINTAGE_PROGRESS = f"""
SELECT year(issued_on)::INT AS issue_year, count(*) AS n_loans,
       count(*) FILTER (booked.paid_cents >= booked.funded_cents) AS n_repaid_in_book,
       count(*) FILTER (latest.paid_cents >= latest.funded_cents) AS n_repaid_now,
       count(*) - count(latest.loan_id) AS n_removed
FROM loans booked LEFT JOIN {book_snapshot_sql("true")} latest ON latest.loan_id = booked.loan_id
GROUP BY issue_year
"""

# Builds a full snapshot of each version and diffs it against the previous version.
_VERSION_COMPARISON = """
WITH batches AS (
    SELECT batch_no, row_number() OVER (ORDER BY batch_no)::INT AS version FROM loan_changes GROUP BY batch_no
), events AS (
    SELECT loan_id, state_code, funded_cents, paid_cents, changed_at, change_id, is_delete, version AS since
    FROM loan_changes JOIN batches USING (batch_no)
    UNION ALL
    SELECT loan_id, state_code, funded_cents, paid_cents, NULL, NULL, false, 0 FROM loans
), versions AS (
    FROM (SELECT *, unnest(range(since, 1 + (SELECT count(*) FROM batches)))::INT AS version FROM events)
    QUALIFY NOT is_delete AND 1 = row_number() OVER (
        PARTITION BY version, loan_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
    )
), compared AS (
    SELECT coalesce(a.version, b.version + 1) AS version, coalesce(a.loan_id, b.loan_id) AS loan_id,
           CASE WHEN b.loan_id IS NULL THEN 'inserted'
                WHEN a.loan_id IS NULL THEN 'deleted'
                WHEN a.state_code IS DISTINCT FROM b.state_code OR a.funded_cents IS DISTINCT FROM b.funded_cents
                     OR a.paid_cents IS DISTINCT FROM b.paid_cents THEN 'updated'
                ELSE 'kept' END AS change,
           b.state_code AS state_code_before, a.state_code AS state_code_after,
           b.funded_cents AS funded_cents_before, a.funded_cents AS funded_cents_after,
           b.paid_cents AS paid_cents_before, a.paid_cents AS paid_cents_after
    FROM versions b FULL JOIN versions a ON a.version = b.version + 1 AND a.loan_id = b.loan_id
)
"""

LOANS_VERSION_HISTORY = f"""
{_VERSION_COMPARISON}
SELECT batch_no, count(*) FILTER (change = 'inserted') AS n_inserted, count(*) FILTER (change = 'updated') AS n_updated,
       count(*) FILTER (change = 'deleted') AS n_deleted, count(*) FILTER (change <> 'deleted') AS n_loans
FROM batches LEFT JOIN compared USING (version) GROUP BY batch_no
"""

LOANS_AUDIT_TRAIL = f"{_VERSION_COMPARISON} FROM compared SEMI JOIN batches USING (version) WHERE change <> 'kept'"

LOANS_WITH_CHANGES = (
    f"SELECT {_BOOK_COLUMNS} FROM loans SEMI JOIN loan_changes USING (loan_id)"
)

LOANS_FEED_RECONCILIATION = """
SELECT loan_id, CASE WHEN n IS NULL THEN 'book' WHEN loans.loan_id IS NULL THEN 'feed' ELSE 'both' END AS found_in,
       coalesce(n, 0) AS n_changes, paid_cents AS book_paid_cents, feed_paid_cents
FROM loans FULL JOIN (
    SELECT loan_id, count(DISTINCT change_id) AS n,
           last(paid_cents ORDER BY changed_at, change_id) FILTER (NOT is_delete) AS feed_paid_cents
    FROM loan_changes GROUP BY loan_id
) USING (loan_id)
"""

LOAN_CHANGES_WITH_LOANS = """
SELECT change_id, loan_id, changed_at, c.paid_cents, l.paid_cents AS book_paid_cents,
       c.paid_cents - l.paid_cents AS paid_since_cents
FROM loan_changes c JOIN loans l USING (loan_id) WHERE NOT is_delete
"""
