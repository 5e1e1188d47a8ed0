"""Tests for line-level validation and schema inference of feed files. The malformed lines are synthetic."""

from __future__ import annotations

import csv
import gzip
import json
import random
import re
from collections import defaultdict

import pytest

from millrace.plans.feeds.inference import (
    detect_schema_drift,
    examine_inbox,
    file_columns,
    split_into_lines,
)
from millrace.plans.flights import feed as flight_feed
from millrace.plans.index import QUERIES
from millrace.plans.routes import jobs as routes
from millrace.sources import feeds
from millrace.sources.datasets import load
from millrace.sources.inline import create_dataframe
from tests.awkward import FEED_FILES
from tests.support import (
    to_multiset,
    get_physical_plan,
    run_sql,
    settings,
    write_folder,
)


def write_inbox(tmp_path, feed: str) -> str:
    return write_folder(
        tmp_path / "inbox",
        {f"f{index}": text for index, text in enumerate(FEED_FILES[feed])},
    )


def test_csv_feed_parses_valid_lines_and_preserves_malformed_lines(spark, tmp_path):
    text = ' \n\r\nname,n\r"a,""b""",+1\r\n x ,\n\nname,n\na\na,1,\na, 1\n\0a\0,x\n#,2'
    lines = feeds.read_csv_feed(
        spark, write_folder(tmp_path, {"a b+.csv": text}), "name STRING, n INT"
    )
    assert to_multiset(feeds.get_valid_lines(lines)) == to_multiset(
        ("a b+.csv", *row) for row in [('a,"b"', 1), (" x ", None), ("#", 2)]
    )
    malformed = ["name,n", "a", "a,1,", "a, 1", "\0a\0,x"]
    assert to_multiset(feeds.get_malformed_lines(lines)) == to_multiset(
        ("a b+.csv", line) for line in malformed
    )


@pytest.mark.parametrize("damage", ["\0\0\0", "\x1a", " \x01 "])
def test_control_character_lines_are_not_treated_as_blank(spark, tmp_path, damage):
    inbox = write_folder(
        tmp_path / "inbox",
        {"a.csv": f"header\nA,B,1\n{damage}", "b.csv": f"\n{damage}\nA,B,2"},
    )
    result = routes.republish_csv(spark, inbox, str(tmp_path / "routes"))
    assert to_multiset(result.receipt()) == to_multiset(
        [("a.csv", False, None, None, None), ("b.csv", True, "A", "B", 2)]
    )
    quarantined_df = flight_feed.ingest(
        spark, inbox, str(tmp_path / "flights")
    ).quarantined
    assert ("a.csv", damage) in to_multiset(
        quarantined_df.select("file_name", "bad_line")
    )
    assert flight_feed.delay_quality(spark, inbox).first().n_lines == 3


EDGE_CASE_FILE_NAMES = [
    "plain",
    "_late",
    ".hidden",
    "_day=1",
    "at 12:30 100%",
    "_metadata.txt",
]
MARKER_FILES = {
    "_SUCCESS": "not\ndata",
    ".gone.crc": "not\ndata",
    "plain._COPYING_": "not\ndata",
}


@pytest.mark.parametrize(
    "read, text", [(feeds.read_csv_feed, "n\n7"), (feeds.read_json_feed, '{"n":7}')]
)
def test_reads_edge_case_file_names_and_skips_marker_files(spark, tmp_path, read, text):
    files = {
        **dict.fromkeys(EDGE_CASE_FILE_NAMES, text),
        "_packed.gz": gzip.compress(text.encode()),
    }
    inbox = write_folder(tmp_path / "in box", files | MARKER_FILES)
    write_folder(tmp_path / "in box" / "_temporary", {"unfinished": text})
    assert to_multiset(read(spark, inbox, "n INT")) == to_multiset(
        (name, 7, None) for name in files
    )
    assert read(spark, f"{inbox}/_late", "n INT").collect() == [("_late", 7, None)]


def test_read_csv_as_text_includes_underscore_prefixed_files(spark, tmp_path):
    inbox = write_folder(tmp_path, {"_only.csv": "n\n7"} | MARKER_FILES)
    assert feeds.read_csv_as_text(spark, inbox, ["n"]).collect() == [("7",)]


def test_detects_headers_across_small_arrow_batches(spark, tmp_path):
    inbox = write_folder(
        tmp_path, {f"{n}.csv": "\n" * n + "1\n1\n\n\n\n1" for n in range(12)}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert to_multiset(feeds.read_csv_as_text(spark, inbox, ["n"]).coalesce(1)) == {
            ("1",): 24
        }


def checked_in_python(line: str) -> tuple:
    """Return the expected parsed values or malformed line for a (STRING, INT, STRING) CSV feed."""
    fields = [field or None for field in next(csv.reader([line]))]
    if len(fields) == 3 and fields[1] is None:
        return *fields, None
    if (
        len(fields) == 3
        and re.fullmatch("[+-]?[0-9]+", fields[1])
        and -(2**31) <= int(fields[1]) < 2**31
    ):
        return fields[0], int(fields[1]), fields[2], None
    return None, None, None, line


def test_random_csv_lines_match_python_reference(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        *"1207",
        *"+- \t,\"\\#'.;e",
        "2147483647",
        "é",
        "\u00a0",
        "\u2028",
        "\U0001f6eb",
        "null",
        "NaN",
    ]

    def generate_field() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(4)))
        is_quoted = "," in text or '"' in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if is_quoted else text

    lines = [
        ",".join(generate_field() for _ in range(rng.choice([2, 3, 3, 3, 4])))
        for _ in range(20_000)
    ]
    lines.append("," * 50_000)
    text = "".join(
        line + rng.choice(["\n", "\r", "\r\n"]) for line in ["header", *lines]
    )
    feed = feeds.read_csv_feed(
        spark, write_folder(tmp_path, {"a.csv": text}), "a STRING, n INT, b STRING"
    )
    assert to_multiset(feed.drop("file_name")) == to_multiset(
        map(checked_in_python, lines)
    )


def test_large_csv_is_split_into_partitions_and_drops_only_header(spark, tmp_path):
    path = write_folder(
        tmp_path, {"big.csv": "n\r\n" + "".join(f"{n}\r\n" for n in range(5000))}
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        lines = feeds.read_csv_feed(spark, path, "n INT")
        assert lines.rdd.getNumPartitions() > 20
        assert sorted(row.n for row in lines.collect()) == list(range(5000))
    assert "Exchange" not in get_physical_plan(lines)


def test_json_values_are_not_coerced(spark, tmp_path):
    valid = ['{"s":"a","n":1,"x":1,"b":true}', '{"x":2.5,"s":null,"S":7}']
    malformed = [
        '{"s":1}',
        '{"n":"1"}',
        '{"n":1.0}',
        '{"n":2147483648}',
        '{"x":"1"}',
        '{"b":1}',
        "[]",
        "{} {}",
    ]
    path = write_folder(tmp_path, {"a": "\n".join(valid + malformed)})
    lines = feeds.read_json_feed(spark, path, "s STRING, n INT, x DOUBLE, b BOOLEAN")
    assert to_multiset(feeds.get_valid_lines(lines)) == to_multiset(
        [("a", "a", 1, 1.0, True), ("a", None, None, 2.5, None)]
    )
    assert [
        row.bad_line for row in feeds.get_malformed_lines(lines).collect()
    ] == malformed


def checked_as_json_in_python(line: str) -> tuple:
    """Return the expected parsed values or malformed line for a JSON feed with schema ``s STRING, n BIGINT``."""
    try:
        record = json.loads(line, parse_constant=int)
        text, number = record.get("s"), record.get("n")
    except (ValueError, AttributeError):
        return None, None, line
    is_bigint = type(number) is int and -(2**63) <= number < 2**63
    is_valid = isinstance(text, str | None) and (number is None or is_bigint)
    return (text, number, None) if is_valid else (None, None, line)


def test_random_json_lines_match_python_reference(spark, tmp_path):
    rng = random.Random(4)
    values = [
        '"a"',
        '""',
        '"7"',
        '"\\u00e9\\t\\""',
        "null",
        "7",
        "-0",
        "7.0",
        "1e2",
        "true",
        "[1]",
        '{"n":"x"}',
        "NaN",
    ]
    values += [str(2**63), str(-(2**63)), "07", "'a'"]

    def generate_line() -> str:
        names = rng.sample(["s", "n", "S", "other"], rng.randrange(4))
        text = "{" + ", ".join(f'"{name}":{rng.choice(values)}' for name in names) + "}"
        pos = rng.randint(1, len(text))
        char = rng.choice('{}[],:" x')
        return rng.choice(
            [text] * 4
            + [
                text[:pos],
                text[:pos] + char + text[pos:],
                f"{text},{text}",
                f"[{text}]",
            ]
        )

    lines = (
        [generate_line() for _ in range(10_000)]
        + values
        + ['{"other":1,"other":2,"n":3}']
    )
    lines += [
        '{"n":1},{"millrace end of line":0}',
        '{"n":2,"millrace end of line":"x"}',
        '{"n":1},{}]}',
    ]
    feed = feeds.read_json_feed(
        spark, write_folder(tmp_path, {"a": "\n".join(lines)}), "s STRING, n BIGINT"
    )
    assert to_multiset(feed.drop("file_name")) == to_multiset(
        map(checked_as_json_in_python, lines)
    )


def test_flight_lines_are_loaded_or_quarantined(spark, tmp_path):
    result = flight_feed.ingest(
        spark, write_inbox(tmp_path, "flights_csv"), str(tmp_path / "out")
    )
    assert dict(result.loaded.groupBy("file_name").count().collect()) == {
        "f0": 4,
        "f2": 1,
        "f4": 1,
    }
    quarantined_df = spark.read.parquet(str(tmp_path / "out" / "quarantined=true"))
    assert dict(quarantined_df.groupBy("file_name").count().collect()) == {
        "f1": 6,
        "f2": 5,
        "f3": 1,
    }
    assert quarantined_df.filter("file_name = 'f3'").first().bad_line == "long " * 3000


def test_delays_read_as_text_compare_as_numbers(spark, tmp_path):
    text = (
        "header\n1,9,1,A\n1, 100 ,1,A,B,extra\n1,NA,1,A,B\n1,,1,A,B\n1,-4\n1,7,1,W"
        + "," * 50_000
    )
    quality = flight_feed.delay_quality(spark, write_folder(tmp_path, {"a.csv": text}))
    assert to_multiset(quality) == to_multiset(
        [("A", 4, 1, 2, 100), (None, 1, 0, 0, -4), ("W", 1, 0, 1, 7)]
    )


def test_one_malformed_line_rejects_entire_csv_file(spark, tmp_path):
    inbox = write_inbox(tmp_path, "routes_csv")
    for _ in range(2):
        result = routes.republish_csv(spark, inbox, str(tmp_path / "out"))
    assert to_multiset(result.refused_files) == to_multiset([("f1",), ("f2",)])
    rows = [
        ('A, "B"', " C ", 1),
        (None, None, None),
        (None, None, None),
        ("007", "#", 0),
        ("007", "#", 0),
    ]
    assert (
        to_multiset(result.accepted_rows)
        == to_multiset(spark.table("route_summaries_csv"))
        == to_multiset(("f0", *row) for row in rows)
    )


def test_strict_read_fails_on_malformed_line_even_for_count(spark, tmp_path):
    inbox = write_inbox(tmp_path, "routes_csv")
    assert routes.read_csv_strictly(spark, f"{inbox}/f0").count() == 5
    with pytest.raises(Exception, match="malformed line in f1: A,B,1.0"):
        routes.read_csv_strictly(spark, f"{inbox}/f1").count()


def test_malformed_json_lines_are_quarantined(spark, tmp_path):
    inbox = write_inbox(tmp_path, "routes_json")
    target_dir = tmp_path / "out"
    quarantine_dir = tmp_path / "broken"
    for _ in range(2):
        published_df = routes.republish_json(
            spark, inbox, str(target_dir), str(quarantine_dir)
        )
    rows = [
        ("é\n", "", 2**63 - 1),
        (None, None, None),
        (None, None, None),
        (None, None, -1),
    ]
    assert to_multiset(published_df) == to_multiset(("f0", *row) for row in rows)
    assert list(target_dir.glob("*.json.snappy"))
    quarantined_df = spark.read.parquet(str(quarantine_dir))
    assert dict(quarantined_df.groupBy("file_name").count().collect()) == {
        "f1": 5,
        "f2": 6,
        "f3": 5,
    }
    assert spark.sql("SELECT max(count) FROM route_summaries_json").first() == (
        2**63 - 1,
    )


def test_rejects_output_paths_overlapping_inbox(spark, tmp_path):
    inbox = write_inbox(tmp_path, "routes_json")
    with pytest.raises(ValueError, match="must not lie within"):
        routes.republish_json(spark, inbox, str(tmp_path), str(tmp_path / "broken"))
    with pytest.raises(ValueError, match="must not lie within"):
        routes.republish_csv(spark, inbox, f"{inbox}/out")


def make_feed_files_df(spark, feed: str, **texts: str):
    files = [(feed, *file) for file in texts.items()]
    return create_dataframe(
        spark, files, "feed STRING, file_name STRING, file_text STRING"
    )


@pytest.mark.parametrize("lines_per_chunk", [1, 2, 1000])
def test_infers_types_from_all_lines_in_file(spark, lines_per_chunk):
    files = make_feed_files_df(
        spark,
        "any",
        c='\ni,"l,",d,b,code,mix,none\r\n1,1,1,true,01,1,\n+2,3000000000,.5,FALSE,2,true,""\ncut,off',
        j='broken\n{"i":1,"d":1,"a":[],"o":{},"n":null}\n{"d":1e3,"l":3000000000,"s":"7"}',
    )
    columns = file_columns(split_into_lines(files, lines_per_chunk)).collect()
    actual = {
        (row.file_format, row.column_name): (row.inferred_type, row.n_values)
        for row in columns
    }
    assert actual == {
        ("csv", "i"): ("int", 2),
        ("csv", "l,"): ("bigint", 2),
        ("csv", "d"): ("double", 2),
        ("csv", "b"): ("boolean", 2),
        ("csv", "code"): ("string", 2),
        ("csv", "mix"): ("string", 2),
        ("csv", "none"): (None, 0),
        ("csv", None): (None, 1),
        ("json", "i"): ("int", 1),
        ("json", "l"): ("bigint", 1),
        ("json", "d"): ("double", 2),
        ("json", "s"): ("string", 1),
        ("json", "a"): ("array", 1),
        ("json", "o"): ("object", 1),
        ("json", "n"): (None, 0),
        ("json", None): (None, 1),
    }


def test_detects_schema_drift_per_feed(spark):
    baseline = dict.fromkeys(("u1", "u2", "u3"), "n,s\n1,a")
    drifted = {"typed": "n,s\nNA,a", "moved": "s,n\na,1", "other": "n,t\n1,a"}
    drifted |= {"bare": "n,s", "void": " \n", "cut": "n,s\n1,a\n2"}
    files = make_feed_files_df(spark, "one", **baseline, **drifted).union(
        make_feed_files_df(spark, "two", alone="n\nNA")
    )
    files = files.union(make_feed_files_df(spark, "three", hollow="{}"))
    findings = detect_schema_drift(split_into_lines(files)).filter(
        "finding <> 'agrees'"
    )
    assert to_multiset(
        findings.select("file_name", "column_name", "finding")
    ) == to_multiset(
        [
            ("typed", "n", "other_type"),
            ("moved", "n", "other_position"),
            ("moved", "s", "other_position"),
            ("other", "t", "extra_column"),
            ("other", "s", "missing_column"),
            ("bare", "n", "no_values"),
            ("bare", "s", "no_values"),
            ("void", None, "empty_file"),
            ("void", "n", "missing_column"),
            ("void", "s", "missing_column"),
            ("cut", None, "unreadable_lines"),
            ("hollow", None, "empty_records"),
        ]
    )


def test_inference_handles_duplicate_column_names_and_indented_json(spark, tmp_path):
    records = [
        {"n": 1, "inner": {"deep": "x"}, "tags": ["a"], 's"': "{"},
        {"n": 2.5, "tags": []},
    ]
    texts = {
        "twice": "x,x,y\n1,a,2",
        "list": json.dumps(records, indent=2),
        "one": json.dumps(records[1], indent=1),
    }
    expected = [
        ("twice", "csv", "x", "int", 1),
        ("twice", "csv", "x#2", "string", 1),
        ("twice", "csv", "y", "int", 1),
        ("list", "indented_json", "n", "double", 2),
        ("list", "indented_json", "inner", "object", 1),
        ("list", "indented_json", "tags", "array", 2),
        ("list", "indented_json", 's"', "string", 1),
        ("one", "indented_json", "n", "double", 1),
        ("one", "indented_json", "tags", "array", 1),
    ]
    table_findings = detect_schema_drift(
        split_into_lines(make_feed_files_df(spark, "any", **texts))
    )
    for findings in (
        table_findings,
        examine_inbox(spark, write_folder(tmp_path, texts)),
    ):
        columns = findings.select(
            "file_name", "file_format", "column_name", "inferred_type", "n_values"
        )
        assert to_multiset(columns.dropna(subset="n_values")) == to_multiset(expected)


def test_inference_splits_large_file_into_partitions(spark, tmp_path):
    write_folder(tmp_path / "feed", {"_big.csv": "n\n" + "1\n" * 5000 + "2.5"})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1001"}):
        assert (
            feeds.read_lines(
                spark, str(tmp_path), recursive=True
            ).rdd.getNumPartitions()
            > 5
        )
        findings = examine_inbox(spark, str(tmp_path)).select(
            "file_name", "column_name", "inferred_type", "n_values"
        )
        assert findings.collect() == [("_big.csv", "n", "double", 5001)]


def infer_expected_type(value) -> str | None:
    if type(value) is int:
        return (
            "int"
            if -(2**31) <= value < 2**31
            else "bigint" if -(2**63) <= value < 2**63 else "double"
        )
    return {
        float: "double",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }.get(type(value))


def csv_value(text: str):
    if re.fullmatch("[+-]?(0|[1-9][0-9]*)", text):
        return int(text)
    return (
        float(text)
        if re.fullmatch(r"[+-]?(0|[1-9][0-9]*)\.[0-9]+", text)
        else text or None
    )


def json_record(line: str) -> dict | None:
    try:
        return {**json.loads(line)}
    except (ValueError, TypeError):
        return None


def infer_expected_columns(text: str) -> list[tuple]:
    """Parse a file line by line and return each column's name, type and non-null count."""
    lines = [line for line in re.split("[\r\n]", text) if line.strip()]
    if 2 * sum(line.lstrip(" \t[").startswith("{") for line in lines) > len(lines):
        records = list(map(json_record, lines))
    else:
        rows = [next(csv.reader([line])) for line in lines]
        values = (
            [None] * len(row) if row == rows[0] else list(map(csv_value, row))
            for row in rows
        )
        records = [
            dict(zip(rows[0], row)) if len(row) == len(rows[0]) else None
            for row in values
        ]
    types_by_column = defaultdict(list)
    for record in records:
        for name, value in (record or {}).items():
            types_by_column[name].extend(filter(None, [infer_expected_type(value)]))
    columns = [] if records and all(records) else [(None, None, records.count(None))]
    for name, value_types in types_by_column.items():
        distinct_types = set(value_types)
        numeric_types = ["int", "bigint", "double"]
        if distinct_types <= set(numeric_types):
            columns.append(
                (
                    name,
                    max(distinct_types, key=numeric_types.index, default=None),
                    len(value_types),
                )
            )
        else:
            columns.append(
                (
                    name,
                    value_types[0] if len(distinct_types) == 1 else "string",
                    len(value_types),
                )
            )
    return columns


def test_inferred_columns_match_python_reference(spark, data_dir):
    files = load(spark, data_dir, "feed_files")
    expected = [
        (file.file_name, *column)
        for file in files.collect()
        for column in infer_expected_columns(file.file_text)
    ]
    columns = file_columns(split_into_lines(files))
    assert to_multiset(
        columns.select("file_name", "column_name", "inferred_type", "n_values")
    ) == to_multiset(expected)


def test_inference_covers_every_file(spark, data_dir):
    reported_files = (
        QUERIES["feed_schema_inference"](spark, data_dir).select("file_name").distinct()
    )
    assert to_multiset(reported_files) == to_multiset(
        run_sql(data_dir, "SELECT file_name FROM feed_files")[1]
    )
