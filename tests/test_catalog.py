"""Tests for catalog operations on databases, tables and views."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import assert_true, col, count

from millrace.scratch import scratch_scope
from millrace.sources import catalog
from millrace.sources.files import write_files
from tests.support import read_folder_contents, get_physical_plan, write_folder


@pytest.fixture
def database(spark, tmp_path) -> str:
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path / "data base"))
    return name


def test_create_database_is_idempotent(spark, database):
    catalog.create_managed_table(spark, f"{database}.numbers", "id BIGINT")
    catalog.create_database(spark, database)
    assert spark.table(f"{database}.numbers").count() == 0
    assert spark.catalog.currentDatabase() == "default"


def test_drop_managed_table_deletes_files(spark, database, tmp_path):
    assert (
        catalog.replace_table(spark.range(3), f"{database}.2010_numbers").count() == 3
    )
    assert spark.catalog.getTable(f"{database}.2010_numbers").tableType == "MANAGED"
    for _ in range(2):
        catalog.drop_table(spark, f"{database}.2010_numbers")
    assert not read_folder_contents(tmp_path)


def test_replace_table_creates_missing_database(spark):
    assert (
        catalog.replace_table(
            spark.range(3), f"test_{uuid.uuid4().hex}.numbers"
        ).count()
        == 3
    )


def test_scratch_database_is_dropped_on_scope_exit(spark):
    with scratch_scope():
        name = catalog.create_scratch_database(spark, "test")
        catalog.replace_table(spark.range(3), f"{name}.numbers")
    assert not spark.catalog.databaseExists(name)


def test_bucketed_tables_have_one_file_per_bucket_and_join_without_shuffle(
    spark, database
):
    left_df, right_df = (
        catalog.replace_table(
            spark.range(0, 600, step),
            f"{database}.every_{step}",
            catalog.BucketSpec("id", 4),
        )
        for step in (2, 3)
    )
    joined_df = left_df.join(right_df.hint("merge"), "id")
    assert (len(left_df.inputFiles()), joined_df.count()) == (4, 100)
    assert "Exchange" not in get_physical_plan(joined_df)


@pytest.mark.parametrize("schema", [None, "id BIGINT"])
def test_failed_replace_preserves_previous_table_state(spark, database, schema):
    name = f"{database}.numbers"
    failing_df = spark.range(100).filter(assert_true(col("id") < 99).isNull())
    for existing_tables in ([], ["numbers"]):
        with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
            catalog.replace_table(failing_df, name, schema=schema)
        assert [
            table.name
            for table in spark.catalog.listTables(database)
            if not table.isTemporary
        ] == existing_tables
        if not existing_tables:
            catalog.replace_table(spark.range(2).toDF("n"), name)
        assert spark.table(name).agg(count("n")).first() == (2,)


def test_save_table_rejects_existing_table(spark, database):
    catalog.save_table(spark.range(5), f"{database}.numbers")
    with pytest.raises(catalog.TableExistsError):
        catalog.save_table(spark.range(1), f"{database}.numbers")
    assert spark.table(f"{database}.numbers").count() == 5


def test_replace_table_ignores_and_preserves_orphan_files(spark, tmp_path):
    write_files(spark.range(7), str(tmp_path / "numbers"))
    name = f"test_{uuid.uuid4().hex}"
    catalog.create_database(spark, name, str(tmp_path))
    assert catalog.replace_table(spark.range(2), f"{name}.numbers").count() == 2
    assert spark.read.parquet(str(tmp_path / "numbers")).count() == 7


def test_replace_table_can_read_from_target_table(spark, database):
    df = catalog.replace_table(spark.range(3), f"{database}.numbers")
    assert sorted(
        catalog.replace_table(df.filter("id > 0"), f"{database}.numbers").collect()
    ) == [(1,), (2,)]


def test_drop_external_table_preserves_files(spark, database, tmp_path):
    input_dir = write_folder(
        tmp_path / "in put", {"a.csv": "code,n\n01,1\n", "b.csv": "code,n\n02,2\n"}
    )
    csv_df = catalog.create_external_table(
        spark, f"{database}.in_place", input_dir, "csv", "code STRING, n INT"
    )
    saved_df = catalog.save_external_table(
        csv_df, f"{database}.saved", str(tmp_path / "co py")
    )
    assert sorted(saved_df.collect()) == [("01", 1), ("02", 2)]
    files_before = read_folder_contents(tmp_path)
    for name in ("in_place", "saved"):
        catalog.drop_external_table(spark, f"{database}.{name}")
    assert read_folder_contents(tmp_path) == files_before


def test_save_external_table_rejects_existing_path(spark, database, tmp_path):
    write_folder(tmp_path, {"a.csv": "n\n1\n"})
    with pytest.raises(FileExistsError):
        catalog.save_external_table(
            spark.range(1), f"{database}.saved", str(tmp_path / "a.csv")
        )
    assert (tmp_path / "a.csv").read_text() == "n\n1\n"


def test_drop_external_table_rejects_managed_table(spark, database):
    catalog.replace_table(spark.range(1), f"{database}.numbers")
    with pytest.raises(ValueError, match="managed"):
        catalog.drop_external_table(spark, f"{database}.numbers")


def test_replace_table_rejects_name_shadowed_by_temp_view(spark):
    catalog.create_temp_view(spark.range(1), "hidden_numbers")
    with pytest.raises(ValueError, match="hides"):
        catalog.replace_table(spark.range(2), "hidden_numbers")
    assert [catalog.drop_view(spark, "hidden_numbers") for _ in range(2)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "avro", "json", "csv"])
def test_file_view_reads_each_format(spark, tmp_path, fmt):
    path = str(tmp_path / "it's here")
    write_files(spark.range(4), path, fmt)
    catalog.create_file_view(spark, "file_numbers", path, fmt, inferSchema=True)
    assert spark.sql("SELECT max(id) FROM file_numbers").first() == (3,)
