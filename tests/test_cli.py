"""Tests for CLI usage messages and end-to-end job runs. All input files are synthetic."""

from __future__ import annotations

import uuid

import pytest

from millrace.cli import main
from millrace.commands import COMMANDS
from millrace.lake.table import VersionedTable
from millrace.plans.fire import jobs as fire
from millrace.plans.fire.expected_sql import FIRE_CALLS_PARTITION_REWRITE
from millrace.plans.loans.expected_sql import LOANS_UPSERT, LOANS_VERSION_READ
from millrace.sources.datasets import dataset_path
from millrace.sources.schemas import SchemaMismatchError
from tests.support import assert_matches_sql, to_multiset, png, run_sql, write_folder


@pytest.fixture
def rows_from(spark, tmp_path):
    """Return a function that runs a command with ``--output`` and reads the output as a DataFrame."""

    def run_command(*argv: str):
        output_dir = str(tmp_path / uuid.uuid4().hex)
        assert main([*argv, "--output", output_dir]) == 0
        return spark.read.parquet(output_dir)

    return run_command


@pytest.mark.parametrize(
    "line",
    [
        "",
        "candy-counts",
        "candy-counts a b",
        "candy-counts a --option b",
        "query nothing a",
        "lake-restore a b",
    ],
)
def test_invalid_arguments_print_usage_and_exit_nonzero(capsys, line):
    with pytest.raises(SystemExit) as exc_info:
        main(line.split())
    assert exc_info.value.code == 2
    assert capsys.readouterr().err.startswith("usage: millrace")


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(capsys, command):
    with pytest.raises(SystemExit) as exc_info:
        main([command, "--help"])
    assert exc_info.value.code == 0
    assert f"usage: millrace {command}" in capsys.readouterr().out


def test_candy_command_outputs_all_rows_of_both_reports(tmp_path, capsys, rows_from):
    counts = [
        ("TX" if n % 3 == 0 else "CA", f"shade {n}", n) for n in range(120, 0, -1)
    ]
    text = "".join(
        f"{state},{color},{n - 1}\n{state},{color},1\n" for state, color, n in counts
    )
    expected = [("all", *row) for row in counts] + [
        ("state", *row) for row in counts if row[0] == "CA"
    ]
    path = write_folder(tmp_path / "tallies", {"a.csv": f"State,Color,Count\n{text}"})
    assert main(["candy-counts", path]) == 0
    summary, header, *data_lines = capsys.readouterr().out.splitlines()
    assert (summary, header) == (
        "All states: 120 rows",
        "report,state_code,color,total",
    )
    assert data_lines == [",".join(map(str, row)) for row in expected]
    assert to_multiset(rows_from("candy-counts", path)) == to_multiset(expected)


def test_fire_reports_command_writes_every_report(spark, sample_dir, tmp_path):
    main(["fire-reports", dataset_path(sample_dir, "fire_calls"), str(tmp_path)])
    counts = {
        name: spark.read.parquet(str(tmp_path / name)).count()
        for name in fire.STANDARD_REPORTS
    }
    summary = spark.read.parquet(str(tmp_path / "summary")).first()
    assert (counts["call_types"], counts["call_timestamps"]) == (
        summary.distinct_call_types,
        summary.n_rows,
    )


def test_lake_commands(spark, sample_dir, tmp_path, capsys):
    loans_path = dataset_path(sample_dir, "loans")
    table_path = str(tmp_path / "book")
    main(["lake-convert", loans_path, str(tmp_path / "loans")])
    assert_matches_sql(
        VersionedTable(spark, str(tmp_path / "loans")).read(), sample_dir, "FROM loans"
    )
    main(["loans-create", loans_path, table_path])
    main(["loans-merge", dataset_path(sample_dir, "loan_changes"), table_path])
    main(["lake-restore", table_path, "3"])
    main(["lake-compact", table_path])
    main(["lake-history", table_path])
    assert (
        capsys.readouterr().out.split()[-8:]
        == "6 merge batch 6 7 restore 8 compact".split()
    )
    assert_matches_sql(
        VersionedTable(spark, table_path).read(), sample_dir, LOANS_VERSION_READ
    )


def test_query_output_persists_after_scratch_cleanup(spark, sample_dir, tmp_path):
    main(["query", "loans_version_read", sample_dir, "--output", str(tmp_path / "out")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), sample_dir, LOANS_VERSION_READ
    )


def test_sql_command_registers_datasets_and_cubed_function(sample_dir, rows_from):
    df = rows_from(
        "sql",
        "SELECT origin, cubed(max(delay)) AS worst FROM flights GROUP BY origin",
        sample_dir,
    )
    expected = "SELECT origin, d * d * d AS worst FROM (SELECT origin, max(delay)::BIGINT d FROM flights GROUP BY 1)"
    assert_matches_sql(df, sample_dir, expected)


def test_sql_statements_share_session_and_temp_views(spark, sample_dir, rows_from):
    statements = [
        "CREATE OR REPLACE TEMP VIEW from_jfk AS SELECT origin, delay FROM flights WHERE origin = 'JFK'",
        "CREATE OR REPLACE GLOBAL TEMP VIEW from_sfo AS SELECT origin, delay FROM flights WHERE origin = 'SFO'",
        "SELECT * FROM from_jfk UNION ALL SELECT * FROM global_temp.from_sfo",
        "DROP VIEW IF EXISTS from_jfk",
        "DROP VIEW IF EXISTS global_temp.from_sfo",
    ]
    expected = "SELECT origin, delay FROM flights WHERE origin IN ('JFK', 'SFO')"
    assert_matches_sql(rows_from("sql", *statements, sample_dir), sample_dir, expected)
    assert not any(map(spark.catalog.tableExists, ("from_jfk", "global_temp.from_sfo")))


def test_all_flag_prints_every_row(spark, sample_dir, capsys):
    main(["sql", "SELECT id FROM range(100)", sample_dir, "--all"])
    assert capsys.readouterr().out.split() == ["id", *map(str, range(100))]


def test_explain_flag_prints_query_plan(spark, sample_dir, capsys):
    main(["query", "flights_with_origin_airport", sample_dir, "--explain"])
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_convert_applies_schema_and_rejects_unknown_format(spark, tmp_path):
    input_dir = write_folder(tmp_path / "in", {"a.csv": "code,n\n007,1\n"})
    main(
        [
            "convert",
            input_dir,
            "csv",
            str(tmp_path / "out"),
            "orc",
            "--option",
            "schema=code STRING, n INT",
        ]
    )
    assert spark.read.orc(str(tmp_path / "out")).collect() == [("007", 1)]
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        main(["convert", input_dir, "csv", str(tmp_path / "other"), "no_such_format"])


def test_reader_options_are_passed_to_job(tmp_path, rows_from):
    path = write_folder(
        tmp_path / "airports",
        {"a.txt": 'airport_code\tcity\nAAA\t"two\nlines"\nBBB\tNA\n'},
    )
    df = rows_from(
        "airports-read", path, "--option", "multiLine=true", "--option", "nullValue=NA"
    )
    assert to_multiset(df) == to_multiset([("AAA", "two\nlines"), ("BBB", None)])


def test_load_reports_loaded_and_quarantined_counts(spark, tmp_path, capsys):
    input_dir = write_folder(
        tmp_path / "inbox", {"a.csv": "header\n1,1,1,A,B\n1,1,1,A,B\nbroken\n"}
    )
    main(["flights-feed", input_dir, str(tmp_path / "out")])
    assert capsys.readouterr().out == "Loaded 2 rows and quarantined 1\n"


def test_flight_tables_are_registered_in_catalog(tmp_path, rows_from):
    path = write_folder(tmp_path / "flights", {"a.csv": "header\n0101,5,9,A,B\n"})
    database = f"test_{uuid.uuid4().hex}"
    totals_df = rows_from("flights-external", path, str(tmp_path / "copy"), database)
    assert to_multiset(totals_df) == to_multiset(
        (source, "A", 1, 5, 9, "0101") for source in ("csv", "saved")
    )
    rows_from("flights-load", path, database)
    assert rows_from(
        "flights-long-distance", f"{database}.flights", "--miles", "8"
    ).collect() == [(9, "A", "B")]
    metadata_df = rows_from("describe-database", database).filter(
        "position = 2 AND table_kind <> 'temporary'"
    )
    table_kinds = {
        "flights": "managed",
        "flights_csv": "external",
        "flights_saved": "external",
    }
    assert to_multiset(metadata_df) == to_multiset(
        (name, kind, 2, "delay", "int") for name, kind in table_kinds.items()
    )


def test_examine_inbox_treats_each_directory_as_separate_feed(tmp_path, rows_from):
    input_dir = write_folder(tmp_path / "inbox", {"alone.csv": "n\nx"})
    write_folder(
        tmp_path / "inbox" / "numbers",
        {"a.csv": "n\n1", "b.csv": "n\n2", "c.csv": "n\nx"},
    )
    mismatches_df = rows_from("examine-inbox", input_dir).filter("finding <> 'agrees'")
    assert mismatches_df.select("file_name", "finding").collect() == [
        ("c.csv", "other_type")
    ]


def test_fire_table_commands(sample_dir, tmp_path, rows_from):
    main(
        [
            "fire-store-by-year",
            dataset_path(sample_dir, "fire_calls"),
            str(tmp_path / "calls"),
        ]
    )
    deduplicated_df = rows_from("fire-delete-doubles", str(tmp_path / "calls"))
    columns, _ = run_sql(sample_dir, FIRE_CALLS_PARTITION_REWRITE)
    assert_matches_sql(
        deduplicated_df.select(columns), sample_dir, FIRE_CALLS_PARTITION_REWRITE
    )


def test_loan_table_commands(awkward_dir, tmp_path, rows_from):
    loans_path = dataset_path(awkward_dir, "loans")
    changes_path = dataset_path(awkward_dir, "loan_changes")
    table_path = str(tmp_path)
    main(["loans-create", loans_path, table_path])
    assert_matches_sql(
        rows_from("loans-upsert", changes_path, table_path), awkward_dir, LOANS_UPSERT
    )
    main(["loans-cap-overpayments", table_path])
    main(["loans-delete-repaid", table_path])
    main(["lake-delete", table_path, "loan_id = 90"])
    changes_df = rows_from(
        "lake-changes", table_path, "loan_id", "--since", "1"
    ).select("version", "change", "before.loan_id")
    assert to_multiset(changes_df) == to_multiset(
        [
            (2, "updated", 4),
            *((3, "deleted", loan_id) for loan_id in (3, 4, 6)),
            (4, "deleted", 90),
        ]
    )
    with pytest.raises(SchemaMismatchError, match="issued_on is not expected"):
        main(["lake-append", loans_path, table_path])
    main(["lake-append", loans_path, table_path, "--evolve"])
    assert [
        len(rows_from("lake-read", table_path, *args).columns)
        for args in ([], ["--version", "4"])
    ] == [9, 4]


@pytest.mark.parametrize(
    "line, content, expected",
    [
        (
            "flights-bands {inbox}",
            "h\n,70,9,A,B",
            (None, 70, 9, "A", "B", "Short Delays"),
        ),
        (
            "flights-rank-routes {inbox} default.ranked_routes",
            "h\n,70,9,SEA,B",
            ("SEA", "B", 70, 1),
        ),
        ("flights-feed-quality {inbox}", "h\n,70,9,A,B", ("A", 1, 0, 1, 70)),
        ("routes-csv {inbox} {out}/rows", "h\nA,B", ("a",)),
        ("routes-csv-strict {inbox}", "h\nA,B,1", ("a", "A", "B", 1)),
        (
            "routes-json {inbox} {out}/rows {out}/broken",
            '{"count":1}',
            ("a", None, None, 1),
        ),
        ("picture-sizes {inbox}", png(4, 5, 1), ("a", 5, 4, 1, 0)),
        (
            "stream-route-totals {inbox} {out}/totals {out}/checkpoint",
            "h\n,70,9,A,B",
            ("A", "B", 1, 1, 70, 70),
        ),
    ],
)
def test_commands_process_single_input_file(
    tmp_path, rows_from, line, content, expected
):
    input_dir = write_folder(tmp_path / "inbox", {"a": content})
    argv = [arg.format(inbox=input_dir, out=tmp_path) for arg in line.split()]
    assert rows_from(*argv).collect() == [expected]


@pytest.mark.parametrize(
    "command, dataset", [("blogs-check", "blog_posts"), ("fire-latest", "fire_calls")]
)
def test_validation_commands_write_valid_and_quarantined_rows(
    spark, awkward_dir, tmp_path, capsys, command, dataset
):
    main([command, dataset_path(awkward_dir, dataset), str(tmp_path / "out")])
    counts = [
        spark.read.parquet(f"{tmp_path}/out/quarantined={flag}").count()
        for flag in ("false", "true")
    ]
    assert capsys.readouterr().out == "Loaded {} rows and quarantined {}\n".format(
        *counts
    )
