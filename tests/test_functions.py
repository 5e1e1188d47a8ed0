"""Tests for column expressions, compared with plain Python equivalents where possible."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import inf, nan

import pandas as pd
import pytest
from pyspark.sql.functions import col, map_keys, parse_json, when

from millrace.functions import arrays, conditions, dates, numbers, text
from millrace.functions.cubes import cube, cube_batch
from millrace.functions.json import json_type, parse_json_object
from millrace.functions.user import make_pandas_udf, register_scalar_udf
from millrace.sources.inline import create_dataframe
from tests.support import get_physical_plan


@pytest.fixture
def apply(spark):
    def apply_to_values(function, values, data_type="string"):
        df = create_dataframe(
            spark, [(value,) for value in values], f"value {data_type}"
        )
        return [row[0] for row in df.select(function(col("value"))).collect()]

    return apply_to_values


def datetime_or_none(*parts: int) -> datetime | None:
    try:
        return datetime(*parts)
    except ValueError:
        return None


@pytest.mark.parametrize("year", [1970, 2024])
def test_packed_time_parsing_matches_python_datetime(apply, year):
    parts = list(product(range(14), range(33), (0, 12, 23, 24), (0, 59, 60)))
    codes = ["".join(f"{number:02}" for number in part) for part in parts]
    expected = [datetime_or_none(year, *part) for part in parts]
    assert apply(lambda code: dates.parse_packed_time(code, year), codes) == expected
    assert apply(lambda code: dates.is_packed_time(code, year), codes) == [
        time is not None for time in expected
    ]


def test_parse_us_datetime_handles_all_am_pm_hours(apply):
    times = [datetime(2021, 3, 14, hour, 30, 59) for hour in range(24)]
    assert (
        apply(
            dates.parse_us_datetime, [f"{time:%m/%d/%Y %I:%M:%S %p}" for time in times]
        )
        == times
    )


def test_parse_short_us_date_does_not_require_leading_zeros(apply):
    texts = ["1/4/2016", "01/04/2016", "2/30/2016", "1/4/16", "1/4/2016 ", "1/4", None]
    assert (
        apply(dates.parse_short_us_date, texts) == [date(2016, 1, 4)] * 2 + [None] * 5
    )


def test_packed_month_parses_only_first_two_characters(apply):
    assert (
        apply(dates.packed_month, ["01junk", "12", "13", "00", "1", " 1", "+1", None])
        == [1, 12] + [None] * 6
    )


def test_parse_integer_is_strict(apply):
    assert apply(text.parse_integer, ["+7", "-0", "007", "2147483647"]) == [
        7,
        0,
        7,
        2**31 - 1,
    ]
    assert set(
        apply(
            text.parse_integer,
            ["2147483648", " 5", "5\n", "1.0", "1e2", "٣", "-", "", None],
        )
    ) == {None}


def test_csv_fields(apply):
    lines = ['a,"b,""c""",, d ', "", ",", '"' + "x," * 50_000 + '"']
    assert apply(text.csv_fields, lines) == [
        ["a", 'b,"c"', "", " d "],
        [""],
        ["", ""],
        ["x," * 50_000],
    ]


def test_parse_json_object_requires_exactly_one_object(apply):
    texts = [
        '{"a":1}',
        " {} ",
        '{"a":1} x',
        '{"a":1},{}',
        '{"a":1}]',
        '{"a":1},null]',
        "[{}]",
        "null",
        "{",
        "",
    ]
    assert (
        apply(lambda line: map_keys(parse_json_object(line)), texts)
        == [["a"], []] + [None] * 8
    )


def test_json_type(apply):
    expected_types = {
        "null": "null",
        "true": "boolean",
        "-3": "integer",
        "3.0": "number",
        "1e2": "number",
    }
    expected_types |= {
        str(2**63): "number",
        '"3"': "string",
        "[3]": "array",
        "{}": "object",
    }
    assert apply(lambda value: json_type(parse_json(value)), expected_types) == list(
        expected_types.values()
    )


def test_finite_values_and_clamping(apply):
    assert (
        apply(numbers.finite_or_null, [1.5, nan, inf, -inf, None], "float")
        == [1.5] + [None] * 4
    )
    assert apply(
        lambda value: numbers.clamp(value, 0, 9), [-1, 4, 10, None], "int"
    ) == [0, 4, 9, None]


@pytest.mark.parametrize(
    "total, count, mean",
    [
        (201, 200, "1.01"),
        (-201, 200, "-1.01"),
        (1, 201, "0.00"),
        (2**31 - 1, 1, "2147483647"),
    ],
)
def test_rounded_mean_is_exact_near_rounding_boundary(spark, total, count, mean):
    df = spark.range(count).select(
        when(col("id") == 0, total).otherwise(0).alias("value")
    )
    assert df.agg(numbers.rounded_mean("value")).first()[0] == Decimal(mean)


def test_array_functions(apply):
    lists = [[3, None, 1, 3], [-3, -4], [], None]
    assert apply(arrays.sorted_set, lists, "array<int>") == [[1, 3], [-4, -3], [], None]
    assert apply(arrays.whole_mean, lists, "array<int>") == [None, -3, None, None]


def test_first_matching_label_returns_first_match_or_default(apply):
    def assign_label(value):
        return conditions.first_matching_label(
            {"big": value > 9, "positive": value > 0}, otherwise="rest"
        )

    assert apply(assign_label, [10, 1, 0, None], "int") == [
        "big",
        "positive",
        "rest",
        "rest",
    ]


def test_scalar_udf_is_null_safe_regardless_of_predicate_order(spark):
    register_scalar_udf(spark, "cubed", cube, "bigint")
    df = spark.sql(
        "SELECT n FROM VALUES (2), (NULL), (-2), (2097152) t(n) WHERE cubed(n) > 0 AND n IS NOT NULL"
    )
    assert [row.n for row in df.collect()] == [2]
    assert "BatchEvalPython" not in get_physical_plan(df)


def test_scalar_udf_accepts_multiple_arguments(spark):
    register_scalar_udf(spark, "repeated", lambda word, times: word * times, "string")
    assert spark.sql(
        "SELECT repeated('ab', 2), repeated('ab', CAST(NULL AS INT))"
    ).first() == ("abab", None)


def test_pandas_udf_preserves_bigint_precision_with_nulls(spark):
    df = create_dataframe(spark, [(2**62 + 1,), (None,)], "n BIGINT").coalesce(1)
    increment_udf = make_pandas_udf(lambda values: values + 1, "bigint")
    assert df.select(increment_udf("n")).collect() == [(2**62 + 2,), (None,)]


def test_scalar_and_pandas_cube_udfs_match(spark, apply):
    values = [None, 0, -7, 2**21 - 1, 2**21, -(2**21), -(2**21) - 1, 2**62]
    expected = [None, 0, -343, (2**21 - 1) ** 3, None, -(2**63), None, None]
    assert (
        apply(register_scalar_udf(spark, "cubed", cube, "bigint"), values, "bigint")
        == expected
    )
    assert apply(make_pandas_udf(cube_batch, "bigint"), values, "bigint") == expected
    assert cube_batch(pd.Series([1, 2, 3])).tolist() == [1, 8, 27]
