"""The versioned table: its operations, what survives a stop, and its audit."""

from __future__ import annotations

import random
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, upper

from millrace.lake.audit import get_row_changes, summarize_versions
from millrace.lake.table import VersionedTable
from millrace.lake.versions import (
    ConcurrentWriteError,
    VersionNotFoundError,
    Version,
    VersionLog,
)
from millrace.operators.changes import MergeSpec
from millrace.sources.inline import create_dataframe
from millrace.sources.schemas import SchemaMismatchError
from tests.support import (
    to_multiset,
    read_folder_contents,
    get_physical_plan,
    stopped_at_version,
)

RULE = MergeSpec(keys=("key",), order_by=("at",), delete_flag="gone")
INITIAL_ROWS = [(1, "a"), (2, "b"), (3, None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_dataframe(spark, values, "key INT, text STRING")


@pytest.fixture
def changes(spark):
    return lambda *values: create_dataframe(
        spark, values, "batch INT, key INT, at INT, gone BOOLEAN, text STRING"
    )


@pytest.fixture
def table(rows, tmp_path) -> VersionedTable:
    return VersionedTable.create(rows(*INITIAL_ROWS), str(tmp_path / "the table"))


def test_create_fails_if_table_exists(table, rows):
    with pytest.raises(FileExistsError):
        VersionedTable.create(rows(), table.path)
    assert to_multiset(VersionedTable(table.spark, table.path).read()) == to_multiset(
        INITIAL_ROWS
    )


def test_interrupted_create_leaves_no_table_and_can_be_retried(spark, rows, tmp_path):
    with stopped_at_version(0):
        VersionedTable.create(rows((9, "lost")), str(tmp_path))
    with pytest.raises(VersionNotFoundError):
        VersionedTable(spark, str(tmp_path)).read()
    assert to_multiset(
        VersionedTable.create(rows(*INITIAL_ROWS), str(tmp_path)).read()
    ) == to_multiset(INITIAL_ROWS)


@pytest.mark.parametrize("number", [-1, 1, 7])
def test_read_raises_for_missing_version(table, number):
    with pytest.raises(VersionNotFoundError):
        table.read(number)


def test_delete_and_update_skip_rows_where_predicate_is_null(table):
    for _ in range(2):
        table.delete_where("text = 'a'")
        table.update_where(
            col("text") != "B", {"text": upper("text"), "key": F.ascii("text")}
        )
    assert to_multiset(table.read()) == to_multiset([(98, "B"), (3, None)])
    assert [version.operation for version in table.history()] == [
        "create",
        "delete",
        "update",
    ]
    assert to_multiset(table.read(0)) == to_multiset(INITIAL_ROWS)


def test_interrupted_delete_preserves_previous_version(table):
    with stopped_at_version(1):
        table.delete_where("key < 3")
    assert to_multiset(table.read()) == to_multiset(INITIAL_ROWS)
    table.delete_where("key < 3")
    assert to_multiset(table.read()) == to_multiset([(3, None)])


def test_only_affected_partitions_are_rewritten(rows, tmp_path):
    initial_rows = [
        (1, "kept"),
        (2, "a/b: 100%"),
        (3, "a/b: 100%"),
        (4, "emptied"),
        (5, None),
        (6, None),
    ]
    table = VersionedTable.create(
        rows(*initial_rows), str(tmp_path / "the table"), partition_by="text"
    )
    files_before = set(table.read().inputFiles())
    table.delete_where("key % 2 = 0")
    assert to_multiset(table.read()) == to_multiset(initial_rows[::2])
    assert {
        file.split("/")[-2] for file in files_before & set(table.read().inputFiles())
    } == {"text=kept"}
    assert "PartitionFilters" in get_physical_plan(table.read().filter("text = 'kept'"))
    table.delete_where("true")
    assert table.read().collect() == []


@pytest.mark.parametrize(
    "offer, complaint",
    [
        (lambda df: df.withColumn("more", lit(1)), "more is not expected"),
        (lambda df: df.drop("text"), "text is missing"),
        (
            lambda df: df.withColumn("key", col("key").cast("bigint")),
            "key is bigint, expected int",
        ),
    ],
)
def test_rejected_append_leaves_files_unchanged(
    table, rows, tmp_path, offer, complaint
):
    before = read_folder_contents(tmp_path)
    with pytest.raises(SchemaMismatchError, match=complaint):
        table.append(offer(rows((4, "d"))))
    assert read_folder_contents(tmp_path) == before


def test_append_matches_columns_by_name_and_supports_schema_evolution(table, rows):
    table.append(rows((4, "d")).select("text", "key"))
    table.append(rows((5, "e")).withColumnRenamed("text", "note"), evolve=True)
    assert to_multiset(table.read()) == to_multiset(
        [*((*row, None) for row in INITIAL_ROWS), (4, "d", None), (5, None, "e")]
    )
    assert table.read(1).columns == ["key", "text"]
    for incompatible_df in (
        rows().withColumn("note", lit(1)),
        rows().withColumnRenamed("text", "TEXT"),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(incompatible_df, evolve=True)


def test_partitioned_appends_are_read_in_one_scan_and_can_be_compacted(rows, tmp_path):
    table = VersionedTable.create(
        rows(*INITIAL_ROWS), str(tmp_path), partition_by="text"
    )
    for key in (4, 5):
        table.append(rows((key, "a")))
    assert "Union" not in get_physical_plan(table.read())
    assert [table.compact().number for _ in range(2)] == [3, 3]
    assert [len(table.version(version).folders) for version in (2, 3)] == [5, 3]
    assert to_multiset(table.read()) == to_multiset([*INITIAL_ROWS, (4, "a"), (5, "a")])
    table.delete_where("key > 1")
    assert table.read().collect() == [(1, "a")]


def test_declare_preserves_existing_table_and_validates_schema(spark, table, rows):
    assert to_multiset(
        VersionedTable.declare(spark, table.path, rows().schema).read()
    ) == to_multiset(INITIAL_ROWS)
    with pytest.raises(SchemaMismatchError, match="text is missing"):
        VersionedTable.declare(spark, table.path, rows().drop("text").schema)


def test_merge_writes_only_change_records(table, changes):
    merge_version = table.merge(
        changes((1, 1, 5, False, "old"), (1, 1, 6, False, None), (1, 9, 1, True, None)),
        RULE,
    )
    assert merge_version.folders == table.version(0).folders
    assert table.merged_changes([merge_version]).count() == 2
    assert to_multiset(table.read(with_order=True)) == to_multiset(
        [(1, None, 6), (2, "b", None), (3, None, None)]
    )


def test_compacted_table_reads_without_shuffle_and_ignores_stale_changes(
    table, changes
):
    table.merge(changes((1, 1, 5, True, None), (1, 2, 5, False, "new")), RULE)
    table.compact()
    assert "Exchange" not in get_physical_plan(table.read())
    table.merge(changes(*((2, key, 4, False, "late") for key in (1, 2, 3))), RULE)
    assert to_multiset(table.read()) == to_multiset([(2, "new"), (3, "late")])


@pytest.mark.parametrize("compacted", [False, True])
def test_earlier_tombstone_does_not_hide_appended_row(table, rows, changes, compacted):
    table.merge(changes((1, 1, 5, True, None)), RULE)
    if compacted:
        table.compact()
    table.append(rows((1, "back")))
    assert to_multiset(table.read()) == to_multiset([(1, "back"), *INITIAL_ROWS[1:]])


def test_merge_rejects_invalid_changes_and_conflicting_spec(table, changes):
    for invalid_change in (
        (1, None, 1, False, "x"),
        (1, 1, None, False, "x"),
        (None, 1, 1, False, "x"),
    ):
        with pytest.raises(Exception, match="a change has a null"):
            table.merge_batches(changes(invalid_change), RULE, "batch")
    with pytest.raises(SchemaMismatchError, match="text is missing"):
        table.merge(changes().drop("text"), RULE)
    assert table.version().number == 0
    table.merge(changes(), RULE)
    with pytest.raises(ValueError, match="merged by"):
        table.merge(changes(), MergeSpec(("key",), ("batch",), "gone"))


def test_batches_resume_after_interruption_and_merge_exactly_once(table, changes):
    changes_df = changes(
        *((batch, 1, batch, False, f"batch {batch}") for batch in (10, 2, 1))
    )
    with stopped_at_version(2):
        table.merge_batches(changes_df, RULE, "batch")
    assert (1, "batch 1") in to_multiset(table.read())
    for _ in range(2):
        table.merge_batches(changes_df, RULE, "batch")
    table.merge_batches(
        changes_df.union(changes((5, 2, 5, False, "straggler"))), RULE, "batch"
    )
    assert [version.batch for version in table.history()] == [None, 1, 2, 10, 5]
    assert to_multiset(table.read()) == to_multiset(
        [(1, "batch 10"), (2, "straggler"), (3, None)]
    )


def test_exactly_one_concurrent_writer_commits_each_version(spark, tmp_path):
    def try_publish(version: int, writer_id: int) -> str | None:
        try:
            return (
                VersionLog(spark, str(tmp_path))
                .publish(Version(version, f"writer {writer_id}", "n INT", []))
                .operation
            )
        except ConcurrentWriteError:
            return None

    with ThreadPoolExecutor(6) as pool:
        for version in range(12):
            committed_operations = list(
                filter(None, pool.map(try_publish, [version] * 6, range(6)))
            )
            latest = VersionLog(spark, str(tmp_path)).get()
            assert (committed_operations, latest.number) == (
                [latest.operation],
                version,
            )


@pytest.mark.parametrize("partition_by", [None, "text"])
def test_randomized_history_matches_reference_model(
    spark, rows, changes, tmp_path, partition_by
):
    """Check every version and the full audit history against a dict of key -> (timestamp, is_deleted, text)."""
    VersionedTable.create(rows(*INITIAL_ROWS), str(tmp_path), partition_by)
    table = VersionedTable(spark, str(tmp_path), max_change_folders=2)
    rng = random.Random(11)
    timestamps = iter(rng.sample(range(1000), 1000))
    states = [{key: (-1, False, text) for key, text in INITIAL_ROWS}]
    for (
        operation
    ) in "merge merge delete merge update restore merge merge merge delete merge compact merge".split():
        state = dict(states[-1])
        if operation == "merge":
            batch = [
                (
                    1,
                    rng.randrange(9),
                    next(timestamps),
                    rng.random() < 0.25,
                    rng.choice("abc"),
                )
                for _ in range(7)
            ]
            table.merge(changes(*batch), RULE)
            for _, key, *change in batch:
                state[key] = max(
                    state.get(key, (-1,)), tuple(change), key=lambda entry: entry[0]
                )
        elif operation == "delete":
            table.delete_where("text = 'a'")
            state = {
                key: (timestamp, is_deleted or text == "a", text)
                for key, (timestamp, is_deleted, text) in state.items()
            }
        elif operation == "update":
            table.update_where("text = 'b'", {"text": lit("a")})
            state = {
                key: (timestamp, is_deleted, "a" if text == "b" else text)
                for key, (timestamp, is_deleted, text) in state.items()
            }
        elif operation == "restore":
            table.restore(2)
            state = states[2]
        else:
            table.compact()
        if table.version().number == len(states):
            states.append(state)

    assert {version.operation for version in table.history()} >= {
        "delete",
        "update",
        "restore",
        "compact",
    }
    snapshots = [
        {
            key: (key, text)
            for key, (_, is_deleted, text) in state.items()
            if not is_deleted
        }
        for state in states
    ]
    for version_number, expected in enumerate(snapshots):
        assert to_multiset(table.read(version_number)) == to_multiset(expected.values())
    expected_changes = [
        (version_number, old.get(key), new.get(key))
        for version_number, (old, new) in enumerate(pairwise(snapshots), start=1)
        for key in old | new
        if old.get(key) != new.get(key)
    ]
    assert to_multiset(get_row_changes(table, ["key"]).drop("change")) == to_multiset(
        expected_changes
    )
    assert to_multiset(
        summarize_versions(table, ["key"]).select("version", "n_rows")
    ) == to_multiset(enumerate(map(len, snapshots)))


def test_audit_handles_schema_evolution(table, rows, changes):
    table.append(rows((4, "d")).withColumn("note", lit("new")), evolve=True)
    table.merge(changes((1, 1, 1, False, "a")).withColumn("note", lit("seen")), RULE)
    inserted = (1, "inserted", None, (4, "d", "new"))
    updated = (2, "updated", (1, "a", None), (1, "a", "seen"))
    assert to_multiset(get_row_changes(table, ["key"])) == to_multiset(
        [inserted, updated]
    )
    assert to_multiset(get_row_changes(table, ["key"], since=1)) == to_multiset(
        [updated]
    )
