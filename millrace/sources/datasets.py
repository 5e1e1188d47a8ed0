"""Input datasets and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.sources import filesystem

# Unless noted otherwise, all columns are nullable and duplicate rows may occur.
SCHEMAS = {
    # One row per flight. The date code is MMddHHmm without a year; delay is in minutes, distance in miles.
    "flights": "date_code STRING, delay INT, distance INT, origin STRING, destination STRING",
    # One row per airport listing; airport codes are not unique.
    "airports": "airport_code STRING, city STRING, state_code STRING, country STRING",
    # One row per reported flight count between two countries.
    "route_summaries": "dest_country_name STRING, origin_country_name STRING, flight_count INT",
    # One row per incoming text file, with its full contents. File names are unique and no column is null.
    "feed_files": "file_name STRING, feed STRING, arrived_at TIMESTAMP_NTZ, file_text STRING",
    # One row per unit dispatched to an emergency call. Dates are strings; delay is the response time in minutes.
    "fire_calls": """
        call_number BIGINT, unit_id STRING, incident_number BIGINT, call_type STRING,
        call_date STRING, watch_date STRING, call_final_disposition STRING, available_dt_tm STRING,
        address STRING, city STRING, zipcode INT, battalion STRING, station_area STRING, box STRING,
        original_priority STRING, priority STRING, final_priority INT, als_unit BOOLEAN,
        call_type_group STRING, num_alarms INT, unit_type STRING, unit_sequence_in_call_dispatch INT,
        fire_prevention_district STRING, supervisor_district STRING, neighborhood STRING,
        geo_location STRING, row_id STRING, delay FLOAT
    """,
    # One row per recorded candy count.
    "candy_counts": "state_code STRING, color STRING, candy_count INT",
    # One row per registered author; names are not unique.
    "authors": "first_name STRING, last_name STRING, state_code STRING, age BIGINT",
    # One row per post, with a unique ID and the campaigns that promoted it.
    "blog_posts": """
        post_id BIGINT, first_name STRING, last_name STRING, url STRING, published STRING, hits INT,
        campaigns ARRAY<STRING>
    """,
    # One row per series of readings, with a unique ID.
    "temperatures": "series_id BIGINT, celsius ARRAY<INT>",
    # One row per loan, with a unique ID. This is the initial snapshot, before any changes.
    "loans": """
        loan_id BIGINT, state_code STRING, funded_cents BIGINT, paid_cents BIGINT, issued_on DATE,
        term_months INT, rate_pct DOUBLE, income_cents BIGINT, defaulted BOOLEAN
    """,
    # One row per delivered change event; redeliveries are exact duplicates. The first five columns are never null.
    "loan_changes": """
        change_id BIGINT, loan_id BIGINT, batch_no INT, changed_at TIMESTAMP_NTZ, is_delete BOOLEAN,
        state_code STRING, funded_cents BIGINT, paid_cents BIGINT, pay_channel STRING
    """,
    # One row per file in an image directory. File names are unique and no column is null.
    "image_files": "file_name STRING, modified_at TIMESTAMP_NTZ, file_bytes BINARY",
}


def dataset_path(data_dir: str, name: str) -> str:
    """Return the dataset path ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def register_dataset_views(spark: SparkSession, data_dir: str) -> None:
    """Register each dataset found in ``data_dir`` as a temporary view with the same name."""
    for name in SCHEMAS:
        if filesystem.exists(spark, dataset_path(data_dir, name)):
            load(spark, data_dir, name).createOrReplaceTempView(name)
