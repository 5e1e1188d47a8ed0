"""Tests for jobs that read and write files and tables."""

from __future__ import annotations

import uuid
from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from millrace.plans.blogs import audience, posts
from millrace.plans.fire import jobs as fire
from millrace.plans.flights import airports, listings
from millrace.plans.flights import jobs as flights
from millrace.plans.loans import book
from millrace.plans.loans import reports as loan_reports
from millrace.plans.loans.expected_sql import LOANS_ROLLBACK, book_snapshot_sql
from millrace.plans.routes import jobs as routes
from millrace.sources import partitions
from millrace.sources.catalog import (
    TableExistsError,
    create_scratch_database,
    create_temp_view,
)
from millrace.sources.datasets import load
from millrace.sources.files import write_files
from millrace.sources.inline import create_dataframe
from millrace.sources.schemas import SchemaMismatchError
from tests.support import (
    assert_matches_sql,
    to_multiset,
    read_folder_contents,
    get_physical_plan,
    stopped_at_version,
    write_folder,
)

# Synthetic test data, including the invalid date.
FLIGHTS_CSV = "date,delay,distance,origin,destination\n01021930,9,679,SEA,SFO\njunk,100,,SEA,\n01021930,9,679,SEA,SFO\n"


@pytest.fixture
def flights_csv(tmp_path) -> str:
    return write_folder(tmp_path / "flights", {"flights.csv": FLIGHTS_CSV})


def test_delay_bands_job_creates_view(spark, flights_csv):
    labeled_rows = (
        flights.label_delay_bands(spark, flights_csv)
        .select("flight_time", "delay_band")
        .collect()
    )
    assert labeled_rows == [
        (None, "Short Delays"),
        *[(datetime(1970, 1, 2, 19, 30), "Tolerable Delays")] * 2,
    ]
    assert spark.sql("SELECT count(flight_time) FROM timed_flights").first() == (2,)


def test_delay_bands_are_sorted_by_origin_then_delay_descending(
    spark, sample_dir, tmp_path
):
    write_files(
        load(spark, sample_dir, "flights").repartition(3), str(tmp_path / "csv"), "csv"
    )
    rows = flights.label_delay_bands(spark, str(tmp_path / "csv")).collect()
    sort_keys = [
        (row.origin or "", row.delay is None, -(row.delay or 0)) for row in rows
    ]
    assert sort_keys == sorted(sort_keys) and len({row.origin for row in rows}) > 100


def test_long_distance_filter_is_pushed_down(spark, sample_dir):
    flights_df = create_temp_view(load(spark, sample_dir, "flights"), "all_flights")
    sql_df = listings.long_distance_from_view(
        spark, "all_flights", condition="origin = 'SEA'"
    )
    for result_df in (
        listings.filter_long_distance(flights_df, condition="origin = 'SEA'"),
        sql_df,
    ):
        assert "EqualTo(origin,SEA)" in get_physical_plan(result_df)


@pytest.mark.parametrize(
    "text",
    [
        f"{FLIGHTS_CSV}1,9,SEA,SFO",
        "date,distance,delay,destination,origin\n1,679,9,A,SEA",
    ],
)
def test_rank_routes_rejects_malformed_record_and_reordered_header(
    spark, tmp_path, text
):
    table = f"{create_scratch_database(spark, 'test')}.routes"
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING|out of place"):
        flights.rank_routes(spark, write_folder(tmp_path, {"a.csv": text}), table)
    assert not spark.catalog.tableExists(table)


def test_long_distance_sql_matches_dataframe_api(spark, sample_dir):
    flights_df = create_temp_view(load(spark, sample_dir, "flights"), "all_flights")
    assert to_multiset(
        listings.long_distance_from_view(spark, "all_flights")
    ) == to_multiset(listings.filter_long_distance(flights_df))


def test_load_managed_table_is_idempotent(spark, flights_csv):
    database = f"test_{uuid.uuid4().hex}"
    for _ in range(2):
        flights.load_managed_table(spark, flights_csv, database)
    expected = [
        *[("01021930", 9, 679, "SEA", "SFO")] * 2,
        ("junk", 100, None, "SEA", None),
    ]
    assert to_multiset(spark.table(f"{database}.flights")) == to_multiset(expected)


def test_external_tables_have_matching_totals_and_do_not_overwrite_input(
    spark, flights_csv, tmp_path
):
    database = create_scratch_database(spark, "test")
    tables = flights.register_external_tables(
        spark, flights_csv, str(tmp_path / "copy"), database
    )
    for existing_path in (
        flights_csv,
        f"{flights_csv}/flights.csv",
        str(tmp_path / "copy"),
    ):
        with pytest.raises(FileExistsError):
            flights.register_external_tables(
                spark, flights_csv, existing_path, database
            )
    assert to_multiset(flights.compute_control_totals(tables)) == to_multiset(
        (kind, "SEA", 3, 118, 1358, "01021930") for kind in tables
    )


def test_routes_are_ranked_numerically_from_stored_table(spark, flights_csv):
    table = f"{create_scratch_database(spark, 'test')}.routes"
    for _ in range(2):
        ranked_df = flights.rank_routes(spark, flights_csv, table)
    assert to_multiset(ranked_df) == to_multiset(
        [("SEA", None, 100, 1), ("SEA", "SFO", 18, 2)]
    )
    assert ranked_df.inputFiles() == spark.table(table).inputFiles()


def test_only_global_temp_view_is_visible_across_sessions(spark, sample_dir):
    flights_df = load(spark, sample_dir, "flights")
    other_session = spark.newSession()
    view_names = ("global_temp.flights_from_sfo", "flights_from_jfk")
    with flights.origin_view(
        flights_df, "SFO", application_wide=True
    ), flights.origin_view(flights_df, "JFK"):
        assert [spark.catalog.tableExists(name) for name in view_names] == [True, True]
        assert [other_session.catalog.tableExists(name) for name in view_names] == [
            True,
            False,
        ]
    assert [spark.catalog.tableExists(name) for name in view_names] == [False, False]


def test_union_contains_filtered_flights_twice(spark, flights_csv):
    listings.union_filtered_flights(
        flights.read_flights_csv(spark, flights_csv), "delay == 9"
    )
    assert spark.table("flight_slice").count() == 2
    assert spark.sql(
        "SELECT count(*), count_if(delay = 9) FROM flights_and_slice"
    ).first() == (5, 4)


def test_airport_names_stay_strings_and_other_types_are_inferred(spark, tmp_path):
    path = write_folder(
        tmp_path, {"a.txt": 'airport_code\tcity\televation\n007\t" A, ""B"""\t12\n'}
    )
    assert airports.read_airports_tsv(spark, path).collect() == [("007", ' A, "B"', 12)]


def test_fire_ingest_writes_parquet_and_table_and_rejects_existing_targets(
    spark, sample_dir, tmp_path
):
    calls_df = load(spark, sample_dir, "fire_calls")
    table = f"{create_scratch_database(spark, 'test')}.calls"
    csv_path = str(tmp_path / "csv")
    parquet_path = str(tmp_path / "parquet")
    write_files(calls_df, csv_path, "csv")
    fire.ingest(spark, csv_path, parquet_path, table)
    before = read_folder_contents(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        fire.ingest(spark, csv_path, parquet_path, table, replace=True)
    with pytest.raises(TableExistsError):
        fire.ingest(spark, csv_path, str(tmp_path / "another"), table)
    assert read_folder_contents(tmp_path) == before
    assert (
        to_multiset(spark.table(table))
        == to_multiset(spark.read.parquet(parquet_path))
        == to_multiset(calls_df.replace("", None))
    )


def test_every_dispatch_is_loaded_deduplicated_or_quarantined(
    spark, awkward_dir, tmp_path
):
    calls_df = load(spark, awkward_dir, "fire_calls")
    result = fire.write_latest_records(calls_df, str(tmp_path / "out"))
    assert to_multiset(result.quarantined.select(calls_df.columns)) == to_multiset(
        calls_df.filter("row_id IS NULL")
    )
    assert to_multiset(result.loaded.select(calls_df.columns)) <= to_multiset(calls_df)
    assert (
        sum(row.n_copies for row in result.loaded.collect())
        + result.quarantined.count()
        == calls_df.count()
    )


def test_delete_double_entries_is_idempotent_and_skips_unaffected_partitions(
    spark, sample_dir, tmp_path
):
    root = tmp_path / "calls"
    fire.write_partitioned_by_year(load(spark, sample_dir, "fire_calls"), str(root))
    before = read_folder_contents(root)
    remaining_df = fire.delete_double_entries(spark, str(root))
    after = read_folder_contents(root)
    assert {file.parent.name for file in set(before) ^ set(after)} == {
        f"call_year={year}" for year in (2021, 2022, 2023)
    }
    assert (
        to_multiset(spark.read.parquet(str(root)))
        == to_multiset(remaining_df)
        == to_multiset(fire.delete_double_entries(spark, str(root)))
    )
    assert read_folder_contents(root) == after


@pytest.mark.parametrize("stopped_write", [1, 2, 3, 4])
def test_interrupted_rewrite_resumes_and_fully_deleted_partition_is_empty(
    spark, tmp_path, stopped_write
):
    root = str(tmp_path / "table")
    schema = "gone BOOLEAN, year INT"
    written_paths = []
    retained_rows = [(False, 2020), (False, 2021), (None, 2021), (False, None)]
    df = create_dataframe(
        spark, [*retained_rows, (True, 2021), (True, 2022), (True, None)], schema
    )
    write_files(df, root, partition_by=["year"])

    def write_with_injected_failure(df, path, **options):
        written_paths.append(path)
        write_files(
            df.limit(0) if len(written_paths) == stopped_write else df, path, **options
        )
        if len(written_paths) == stopped_write:
            raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped by the test"
    ):
        patch.setattr(partitions, "write_files", write_with_injected_failure)
        partitions.delete_where(spark, root, schema, "year", col("gone"))
    partitions.delete_where(spark, root, schema, "year", col("gone"))
    assert to_multiset(spark.read.parquet(root)) == to_multiset(retained_rows)

    write_files(
        create_dataframe(spark, [(False, 2021)], schema),
        root,
        mode="append",
        partition_by=["year"],
    )
    partitions.delete_where(spark, root, schema, "year", col("gone"))
    assert to_multiset(spark.read.parquet(root)) == to_multiset(
        [*retained_rows, (False, 2021)]
    )


def test_invalid_posts_are_quarantined_with_all_columns(spark, awkward_dir, tmp_path):
    posts_df = load(spark, awkward_dir, "blog_posts")
    result = posts.load_valid_posts(posts_df, str(tmp_path / "out"))
    assert {row.missing_fields for row in result.loaded.collect()} == {""}
    assert all(row.missing_fields for row in result.quarantined.collect())
    assert to_multiset(result.all_rows().select(posts_df.columns)) == to_multiset(
        posts_df
    )


def test_hits_by_channel_validates_channel_definitions(spark, awkward_dir):
    posts_df = load(spark, awkward_dir, "blog_posts")
    totals_df = audience.hits_by_channel(
        posts_df, [("unused", ["x", None]), ("bare", [])]
    )
    assert to_multiset(totals_df) == to_multiset([("unused", 0, 0), ("bare", 0, 0)])
    with pytest.raises(SchemaMismatchError):
        audience.hits_by_channel(posts_df, [("social", "forum")])
    with pytest.raises(ValueError, match="only once"):
        audience.hits_by_channel(posts_df, [("social", [])] * 2)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_republish_is_idempotent(spark, awkward_dir, tmp_path, fmt):
    summaries_df = load(spark, awkward_dir, "route_summaries")
    write_files(summaries_df, str(tmp_path / "in"), fmt)
    for _ in range(2):
        published_df = routes.republish(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), fmt
        )
    assert (
        to_multiset(published_df)
        == to_multiset(spark.table(f"route_summaries_{fmt}"))
        == to_multiset(summaries_df)
    )
    assert all(file.endswith(f".snappy.{fmt}") for file in published_df.inputFiles())


def test_repeated_upsert_leaves_values_unchanged(spark, awkward_dir, tmp_path):
    table = book.create_book(load(spark, awkward_dir, "loans"), str(tmp_path))
    first_df, second_df = (
        book.upsert(table, load(spark, awkward_dir, "loan_changes")) for _ in range(2)
    )
    assert to_multiset(first_df.replace("inserted", "updated")) == to_multiset(
        second_df
    )
    assert to_multiset(table.read(1)) == to_multiset(table.read(2))


def test_upsert_returns_stored_rows_for_out_of_order_changes(
    spark, sample_dir, tmp_path
):
    table = book.create_book(load(spark, sample_dir, "loans"), str(tmp_path))
    changes_df = load(spark, sample_dir, "loan_changes")
    book.merge_batches(table, changes_df.filter("batch_no % 2 = 1"))
    assert to_multiset(
        book.upsert(table, changes_df.filter("batch_no % 2 = 0")).drop("outcome")
    ) == to_multiset(table.read())


@pytest.mark.parametrize("stop", [4, 5, 6])
def test_interrupted_rollback_resumes_and_retains_reverted_version(
    spark, sample_dir, tmp_path, stop
):
    table = book.create_book(load(spark, sample_dir, "loans"), str(tmp_path))
    changes_df = load(spark, sample_dir, "loan_changes")
    with stopped_at_version(stop):
        book.merge_with_rollback(table, changes_df, bad_batch=4)
    for _ in range(2):
        book.merge_with_rollback(table, changes_df, bad_batch=4)
    steps = [version.batch or version.operation for version in table.history()]
    assert steps == ["create", 1, 2, 3, 4, "restore", 5, 6]
    assert_matches_sql(table.read(), sample_dir, LOANS_ROLLBACK)
    assert_matches_sql(
        table.read(4, with_order=True),
        sample_dir,
        f"FROM {book_snapshot_sql('batch_no <= 4')}",
    )


def test_only_batches_matching_schema_are_appended(
    spark, awkward_dir, tmp_path, caplog
):
    table = book.create_book(load(spark, awkward_dir, "loans"), str(tmp_path))
    loan_df = table.read().filter("loan_id = 6")
    results_df = book.append_with_schema_check(
        table,
        {
            "cut": loan_df.drop("state_code"),
            "turned": loan_df.select(loan_df.columns[::-1]),
        },
    )
    assert to_multiset(results_df) == to_multiset(
        [(1, "cut", False, 7, 250), (2, "turned", True, 8, 350)]
    )
    assert table.version().number == 1
    assert "cut: column state_code is missing" in caplog.text


@pytest.mark.parametrize(
    "moment", [datetime(2023, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 15)]
)
def test_validity_periods_match_point_in_time_snapshot(spark, awkward_dir, moment):
    loans_df = load(spark, awkward_dir, "loans")
    changes_df = load(spark, awkward_dir, "loan_changes")
    periods = loan_reports.build_validity_periods(loans_df, changes_df).collect()
    active_rows = [
        row[:-1]
        for row in periods
        if (row.valid_from or datetime.min) <= moment < (row.valid_to or datetime.max)
    ]
    assert to_multiset(active_rows) == to_multiset(
        loan_reports.get_snapshot_as_of(loans_df, changes_df, moment)
    )
