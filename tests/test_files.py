"""Tests for file I/O, inline DataFrames and the shared scratch directory."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Row
from pyspark.sql.functions import length, lit, nullif

from millrace import scratch
from millrace.sources import filesystem
from millrace.sources.files import (
    read_csv_with_schema,
    read_csv_infer_schema,
    read_files,
    write_files,
)
from millrace.sources.inline import create_dataframe
from millrace.sources.media import read_binary_files, read_images
from millrace.sources.schemas import SchemaMismatchError, to_struct_type
from tests.awkward import EDGE_CASE_TEXTS, IMAGES
from tests.support import to_multiset, read_folder_contents, png, write_folder


@pytest.fixture
def mixed(spark):
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 123456)
    rows = [
        (text, 2**40, 0.1, Decimal("1.25"), date(1900, 1, 1), timestamp)
        for text in EDGE_CASE_TEXTS
    ]
    schema = "text STRING, whole BIGINT, part FLOAT, money DECIMAL(9,2), day DATE, moment TIMESTAMP_NTZ"
    return create_dataframe(spark, [*rows, *rows[:3], (None,) * 6], schema)


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro"])
def test_self_describing_formats_round_trip(spark, mixed, tmp_path, fmt):
    write_files(mixed, str(tmp_path / "out"), fmt, compression="snappy")
    reloaded_df = read_files(spark, str(tmp_path / "out"), fmt)
    assert reloaded_df.dtypes == mixed.dtypes
    assert to_multiset(reloaded_df) == to_multiset(mixed)


def test_json_round_trip(spark, mixed, tmp_path):
    write_files(mixed, str(tmp_path / "out"), "json", compression="snappy")
    assert to_multiset(
        read_files(spark, str(tmp_path / "out"), "json", mixed.schema)
    ) == to_multiset(mixed)


def test_csv_round_trip_only_converts_empty_strings_to_null(spark, mixed, tmp_path):
    write_files(mixed, str(tmp_path / "out"), "csv")
    reloaded_df = read_files(
        spark, str(tmp_path / "out"), "csv", mixed.schema, multiLine=True
    )
    assert to_multiset(reloaded_df) == to_multiset(
        mixed.withColumn("text", nullif("text", lit("")))
    )


def test_avro_writes_container_files_and_rejects_other_formats(spark, tmp_path):
    write_files(spark.range(3), str(tmp_path / "avro"), "avro")
    assert {file.read_bytes()[:4] for file in (tmp_path / "avro").glob("*.avro")} == {
        b"Obj\x01"
    }
    write_files(spark.range(3), str(tmp_path / "parquet"))
    with pytest.raises(Py4JJavaError, match="Not an Avro data file"):
        read_files(spark, str(tmp_path / "parquet"), "avro")


def test_reads_csv_with_default_explicit_or_inferred_schema(spark, tmp_path):
    path = write_folder(tmp_path, {"a.csv": "code,n\n0101,5\n"})
    assert read_files(spark, path, "csv").first() == Row(code="0101", n="5")
    assert read_files(spark, path, "csv", "x STRING, y INT").first().asDict() == {
        "x": "0101",
        "y": 5,
    }
    assert read_csv_infer_schema(spark, path).first() == (101, 5)
    assert read_csv_infer_schema(spark, path, keep_as_text=["code"]).first() == (
        "0101",
        5,
    )


def test_malformed_csv_fails_unless_mode_is_permissive(spark, tmp_path):
    path = write_folder(tmp_path, {"a.csv": "code,n\nx,many\n"})
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        read_files(spark, path, "csv", "code STRING, n INT").collect()
    assert read_files(
        spark, path, "csv", "code STRING, n INT", mode="PERMISSIVE"
    ).collect() == [("x", None)]


@pytest.mark.parametrize("line", ["x", "x,1,2"])
def test_wrong_field_count_fails_even_when_selecting_one_column(spark, tmp_path, line):
    df = read_csv_with_schema(
        spark,
        write_folder(tmp_path, {"a.csv": f"code,n\n{line}\n"}),
        "code STRING, n INT",
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        df.select("code").collect()


def test_csv_header_allows_renamed_but_not_reordered_columns(spark, tmp_path):
    schema = "call_date STRING, delay INT, distance INT"
    folder = write_folder(
        tmp_path,
        {
            "a.csv": "the.day,Delay,distance\nlonger,1,2\n",
            "b.csv": "day,distance,delay\n",
        },
    )
    assert read_csv_with_schema(spark, f"{folder}/a.csv", schema).first() == Row(
        call_date="longer", delay=1, distance=2
    )
    with pytest.raises(SchemaMismatchError, match="out of place"):
        read_csv_with_schema(spark, f"{folder}/b.csv", schema)
    with pytest.raises(Exception, match="header does not conform"):
        read_csv_with_schema(spark, folder, schema).select("delay").collect()


def test_get_input_roots_returns_root_paths_not_individual_files(spark, tmp_path):
    df = read_files(
        spark,
        write_folder(tmp_path / "in 100%", {"a.csv": "n\n1\n", "b.csv": "n\n2\n"}),
        "csv",
    )
    assert filesystem.get_input_roots(df.union(spark.range(1))) == {
        f"file:{tmp_path}/in 100%"
    }


def test_replacing_existing_output_requires_overwrite_mode(spark, tmp_path):
    path = str(tmp_path / "out")
    write_files(spark.range(3), path)
    original_contents = read_folder_contents(tmp_path)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_files(spark.range(5), path)
    assert read_folder_contents(tmp_path) == original_contents
    write_files(spark.range(5), path, mode="overwrite")
    assert read_files(spark, path).count() == 5


@pytest.mark.parametrize("target", ["in put", "in put/a.csv", "in put/../in put/", "."])
def test_overwrite_rejects_target_overlapping_input(spark, tmp_path, target):
    df = read_files(
        spark, write_folder(tmp_path / "in put", {"a.csv": "n\n1\n"}), "csv"
    )
    with pytest.raises(ValueError, match="refusing"):
        write_files(df, f"{tmp_path}/{target}", mode="overwrite")
    assert df.count() == 1


def test_dynamic_overwrite_replaces_only_the_written_partitions(spark, tmp_path):
    path = str(tmp_path / "out")
    write_files(
        create_dataframe(spark, [("old", 1), ("old", 2)], ["state", "year"]),
        path,
        partition_by=["year"],
    )
    updates_df = create_dataframe(spark, [("new", 2)], ["state", "year"])
    write_files(
        updates_df,
        path,
        mode="overwrite",
        partition_by=["year"],
        partitionOverwriteMode="dynamic",
    )
    assert to_multiset(read_files(spark, path)) == to_multiset([("old", 1), ("new", 2)])


def test_images_are_decoded_by_content(spark, tmp_path):
    images = read_images(spark, write_folder(tmp_path, IMAGES))
    sizes = images.select(
        "file_name",
        "image.height",
        "image.width",
        "image.nChannels",
        length("image.data"),
    )
    assert {name: size for name, *size in sizes.collect()} == {
        "gray.png": [5, 4, 1, 20],
        "color 100%+.jpg": [4, 6, 3, 72],
        "same.jpg": [4, 6, 3, 72],
        "alpha.JPG": [9, 7, 4, 252],
        "cut.jpg": [-1, -1, -1, 0],
        "notes.jpg.txt": [-1, -1, -1, 0],
    }


def test_binary_files_are_filtered_by_glob_and_read_in_full(spark, tmp_path):
    files = read_binary_files(spark, write_folder(tmp_path, IMAGES), "*.jpg").collect()
    expected = {
        name: IMAGES[name] for name in ("color 100%+.jpg", "same.jpg", "cut.jpg")
    }
    assert {file.file_name: file.content for file in files} == expected


def test_media_readers_preserve_edge_case_file_names_and_modification_times(
    spark, tmp_path
):
    names = ["plain.jpg", "_DSC0001.jpg", ".h.jpg", "at 12:30.jpg"]
    folder = write_folder(
        tmp_path,
        dict.fromkeys([*names, "_other.png", "_SUCCESS", ".x.crc"], png(4, 5, 1)),
    )
    for name in names:
        os.utime(tmp_path / name, (86_400, 86_400))
    sizes = read_images(spark, folder).select("file_name", "image.width")
    assert to_multiset(sizes) == to_multiset(
        (name, 4) for name in [*names, "_other.png"]
    )
    files = read_binary_files(spark, folder, "*.jpg").drop("n_bytes")
    assert to_multiset(files) == to_multiset(
        (name, datetime(1970, 1, 2), png(4, 5, 1)) for name in names
    )


def test_create_dataframe_accepts_column_names_or_schema(spark):
    df = create_dataframe(spark, [Row("Ann", 20), ["Bo", None]], ["name", "age"])
    assert df.dtypes == [("name", "string"), ("age", "bigint")]
    for schema in (
        "id INT, tags ARRAY<STRING>",
        to_struct_type("id INT, tags ARRAY<STRING>"),
    ):
        assert create_dataframe(
            spark, [(1, ["a", None]), (2, None)], schema
        ).collect() == [(1, ["a", None]), (2, None)]


@pytest.mark.parametrize(
    "row", [(None, []), ("1", []), (2**31, []), (1,), (1, [], 3), (1, "a"), (1, [7])]
)
def test_create_dataframe_rejects_schema_mismatch(spark, row):
    with pytest.raises(SchemaMismatchError):
        create_dataframe(
            spark, [(1, ["a"]), row], "id INT NOT NULL, tags ARRAY<STRING>"
        )


def get_staging_dir(staged_df) -> Path:
    return Path(staged_df.inputFiles()[0].removeprefix("file://")).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    staged_df = scratch.materialize(spark.range(5), "numbers")
    assert get_staging_dir(staged_df).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert staged_df.count() == 5


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_root_falls_back_to_warehouse_dir_in_local_mode(spark, tmp_path):
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    conf = {"spark.sql.warehouse.dir": str(tmp_path)}
    session = SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    assert (
        scratch.scratch_root(session)
        == scratch.scratch_root(session)
        == str(*tmp_path.iterdir())
    )


def test_materialize_with_cleanup_keeps_result_and_removes_intermediates(spark):
    intermediate_dirs = []

    def build():
        intermediate_df = scratch.materialize(spark.range(4), "step")
        intermediate_dirs.append(get_staging_dir(intermediate_df))
        return intermediate_df.filter("id > 0")

    assert scratch.materialize_with_cleanup(spark, "result", build).count() == 3
    assert not intermediate_dirs[0].exists()


def test_scratch_scope_removes_only_its_own_directories(spark, tmp_path):
    outer_dir = get_staging_dir(scratch.materialize(spark.range(1), "outer"))
    with scratch.scratch_scope():
        checkpoint = scratch.RollingCheckpoint("state")
        first_df = checkpoint.advance(spark.range(3))
        previous_dir = get_staging_dir(first_df)
        latest_dir = get_staging_dir(checkpoint.advance(first_df.filter("id > 0")))
        assert (previous_dir.exists(), latest_dir.exists()) == (False, True)
    assert (outer_dir.exists(), latest_dir.exists()) == (True, False)
    with pytest.raises(ValueError, match="not a temporary folder"):
        filesystem.remove_temporary(spark, str(tmp_path))
