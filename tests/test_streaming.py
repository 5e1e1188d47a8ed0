"""Test that streaming jobs match batch results across micro-batch splits, restarts and replays."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc

from millrace.lake.table import VersionedTable
from millrace.plans.loans.book import create_book
from millrace.plans.loans.expected_sql import book_snapshot_sql
from millrace.sources.datasets import SCHEMAS, load
from millrace.sources.files import write_files
from millrace.sources.inline import create_dataframe
from millrace.streaming import flights, loans, streams
from tests.support import (
    assert_matches_sql,
    to_multiset,
    stopped_at_version,
    write_folder,
)

EXPECTED_SQL = {
    loans.ingest_changes: "SELECT * FROM loan_changes",
    loans.merge_into_book: f"SELECT * FROM {book_snapshot_sql('true')}",
    loans.keep_state_totals: """
        SELECT state_code, count(DISTINCT change_id) AS n_changes,
               count(DISTINCT change_id) FILTER (paid_cents >= funded_cents) AS n_repaid,
               max(changed_at) AS last_changed_at
        FROM loan_changes WHERE NOT is_delete GROUP BY ALL
    """,
    loans.keep_daily_activity: """
        SELECT changed_at::DATE AS change_date, count(DISTINCT change_id) AS n_changes,
               count(DISTINCT change_id) FILTER (is_delete) AS n_deletes, count(DISTINCT loan_id) AS n_loans
        FROM loan_changes GROUP BY ALL
    """,
}


@pytest.fixture
def paths(tmp_path) -> list[str]:
    return [str(tmp_path / name) for name in ("inbox", "table", "checkpoint")]


def prepare_stream_inputs(
    spark, data_dir: str, job, table_path: str, n_batches: int
) -> list:
    """Create the loan book if the job needs it, and split the changes round-robin so duplicates span batches."""
    if job is loans.merge_into_book:
        create_book(load(spark, data_dir, "loans"), table_path)
    changes = load(spark, data_dir, "loan_changes").orderBy(desc("change_id")).collect()
    batches = (changes[n::n_batches] for n in range(n_batches))
    return [
        create_dataframe(spark, batch, SCHEMAS["loan_changes"]).coalesce(1)
        for batch in batches
    ]


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_matches_batch_result_after_backlog_and_restart(spark, sample_dir, paths, job):
    *backlog, last_df = prepare_stream_inputs(spark, sample_dir, job, paths[1], 4)
    for batches in (backlog, [], [last_df]):
        for batch_df in batches:
            write_files(batch_df, paths[0], mode="append")
        result = job(spark, *paths, maxFilesPerTrigger=1)
    assert_matches_sql(result, sample_dir, EXPECTED_SQL[job])


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "job", [loans.merge_into_book, loans.keep_state_totals, loans.keep_daily_activity]
)
def test_recovers_from_interrupted_micro_batch(
    spark, awkward_dir, paths, job, after_publishing
):
    first_df, second_df, third_df = prepare_stream_inputs(
        spark, awkward_dir, job, paths[1], 3
    )
    write_files(first_df, paths[0], mode="append")
    job(spark, *paths)
    write_files(second_df, paths[0], mode="append")
    with stopped_at_version(2, after_publishing):
        job(spark, *paths)
    write_files(third_df, paths[0], mode="append")
    assert_matches_sql(job(spark, *paths), awkward_dir, EXPECTED_SQL[job])
    assert VersionedTable(spark, paths[1]).version().number == 3


def test_append_only_table_rejects_new_checkpoint(spark, awkward_dir, paths):
    first_df, second_df = prepare_stream_inputs(
        spark, awkward_dir, loans.ingest_changes, paths[1], 2
    )
    write_files(first_df, paths[0])
    loans.ingest_changes(spark, *paths)
    write_files(second_df, paths[0], mode="append")
    with pytest.raises(ValueError, match="another checkpoint"):
        loans.ingest_changes(spark, paths[0], paths[1], f"{paths[2]}-new")
    assert_matches_sql(
        loans.ingest_changes(spark, *paths),
        awkward_dir,
        EXPECTED_SQL[loans.ingest_changes],
    )


def test_lost_checkpoint_does_not_double_count_distinct_totals(
    spark, awkward_dir, paths
):
    job = loans.keep_daily_activity
    write_files(load(spark, awkward_dir, "loan_changes"), paths[0])
    job(spark, *paths)
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job(spark, paths[0], paths[1], f"{paths[2]}-new")
    assert_matches_sql(
        VersionedTable(spark, paths[1]).read(), awkward_dir, EXPECTED_SQL[job]
    )


def test_state_operations_per_micro_batch_do_not_grow_with_history(
    spark, paths, monkeypatch
):
    for batch in range(10):
        ids = [*range(100 * batch, 100 * batch + 100), *[0] * 900]
        rows = [
            (n, 7, batch, datetime(2024, 1, 1 + n % 28), False, "CA", 5, 5, None)
            for n in ids
        ]
        write_files(
            create_dataframe(spark, rows, SCHEMAS["loan_changes"]).coalesce(1),
            paths[0],
            mode="append",
        )
    queries, original_finish = [], streams._finish
    monkeypatch.setattr(
        streams,
        "_finish",
        lambda query: queries.append(query) or original_finish(query),
    )
    assert (
        loans.keep_state_totals(spark, *paths, maxFilesPerTrigger=1).first().n_changes
        == 1000
    )
    progress = queries[0].recentProgress
    assert [update.numInputRows for update in progress] == [1000] * 10
    state_metrics = [update.stateOperators[0] for update in progress]
    assert [metrics.numRowsUpdated for metrics in state_metrics] == [100] + [101] * 9
    assert (
        max(metrics.customMetrics["rocksdbGetCount"] for metrics in state_metrics)
        <= 2 * 101
    )


def test_rejects_versioned_table_as_source(spark, awkward_dir, paths):
    VersionedTable.create(
        load(spark, awkward_dir, "loan_changes"), paths[0]
    ).delete_where("is_delete")
    with pytest.raises(ValueError, match="versioned table"):
        loans.keep_state_totals(spark, *paths)


def test_totals_update_from_upstream_stream_output(spark, tmp_path):
    input_dir, table_path, totals_path = (
        str(tmp_path / name) for name in ("inbox", "table", "totals")
    )
    for change_id in (1, 2, 1):
        change = (
            change_id,
            7,
            1,
            datetime(2024, 1, change_id),
            False,
            "CA",
            5,
            5,
            None,
        )
        write_files(
            create_dataframe(spark, [change], SCHEMAS["loan_changes"]),
            input_dir,
            mode="append",
        )
        loans.ingest_changes(spark, input_dir, table_path, f"{table_path}-checkpoint")
        result = loans.keep_state_totals(
            spark, table_path, totals_path, f"{totals_path}-checkpoint"
        )
    assert result.collect() == [("CA", 2, 2, datetime(2024, 1, 2))]


def test_ingests_late_file_with_old_modification_time(spark, paths):
    input_dir = Path(write_folder(Path(paths[0]), {"new.csv": "header\n1,1,1,A,B\n"}))
    flights.keep_route_totals(spark, *paths)
    write_folder(input_dir, {"old.csv": "header\n1,2,1,A,B\n"})
    os.utime(input_dir / "old.csv", (86_400, 86_400))
    assert flights.keep_route_totals(spark, *paths).collect() == [
        ("A", "B", 2, 0, 3, 2)
    ]


def test_route_totals_count_each_file_once(spark, paths):
    header = "date,delay,distance,origin,destination\n"
    write_folder(
        Path(paths[0]), {"a.csv": header + "1,11,1,A,B\n1,,1,,B\n", "b.csv": header}
    )
    totals = flights.keep_route_totals(spark, *paths)
    assert to_multiset(totals) == to_multiset(
        [("A", "B", 1, 1, 11, 11), (None, "B", 1, 0, None, None)]
    )
    write_folder(Path(paths[0]), {"c.csv": header + '1,10,1,A,B\n1,-3,1,"",B\n'})
    for _ in range(2):
        totals = flights.keep_route_totals(spark, *paths)
        assert to_multiset(totals) == to_multiset(
            [("A", "B", 2, 1, 21, 11), (None, "B", 2, 0, -3, -3)]
        )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        flights.keep_route_totals(spark, paths[0], paths[1], f"{paths[2]}-new")
