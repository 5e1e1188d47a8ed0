"""Strict parsers for the date strings in the feeds.

Each parser validates the format first, so malformed and invalid dates return null instead of raising.
Timestamps are wall-clock times (``timestamp_ntz``) and are unaffected by the session time zone.
"""

from __future__ import annotations

import calendar

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    substring,
    substring_index,
    timestamp_add,
    try_make_timestamp_ntz,
    unix_seconds,
    when,
)

from millrace.functions.text import matches_fully

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_US_DATE_PATTERN = f"[0-9]{{2}}/[0-9]{{2}}/{_YEAR_PATTERN}"
_TIME_12H_PATTERN = "(?:0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]"
_TIME_24H_PATTERN = "(?:[01][0-9]|2[0-3])[0-5][0-9]"


def _extract_int(text: Column, start: int, length: int = 2) -> Column:
    return substring(text, start, length).try_cast("int")


def _make_timestamp(
    year: Column, month: Column, day: Column, *time_parts: Column
) -> Column:
    hour, minute, second = [*time_parts, lit(0), lit(0), lit(0)][:3]
    return try_make_timestamp_ntz(year, month, day, hour, minute, second)


def parse_us_date(text: Column) -> Column:
    """Parse an MM/dd/yyyy date as a timestamp at midnight."""
    midnight = _make_timestamp(
        _extract_int(text, 7, 4), _extract_int(text, 1), _extract_int(text, 4)
    )
    return when(matches_fully(text, _US_DATE_PATTERN), midnight)


def parse_us_datetime(text: Column) -> Column:
    """Parse an MM/dd/yyyy hh:mm:ss timestamp followed by AM or PM (case-insensitive)."""
    is_pm = substring(text, 21, 1).isin("P", "p").cast("int")
    time_parts = (
        _extract_int(text, 12) % 12 + is_pm * 12,
        _extract_int(text, 15),
        _extract_int(text, 18),
    )
    timestamp = _make_timestamp(
        _extract_int(text, 7, 4),
        _extract_int(text, 1),
        _extract_int(text, 4),
        *time_parts,
    )
    return when(
        matches_fully(text, f"{_US_DATE_PATTERN} {_TIME_12H_PATTERN}"), timestamp
    )


def parse_short_us_date(text: Column) -> Column:
    """Parse an M/d/yyyy date; leading zeros in the month and day are optional."""
    month_and_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(text, "/", -1), month_and_day)
    return when(
        matches_fully(text, f"[0-9]{{1,2}}/[0-9]{{1,2}}/{_YEAR_PATTERN}"),
        year_first.try_cast("date"),
    )


def is_packed_time(code: Column, year: int = 1970) -> Column:
    """Check whether ``code`` is a valid MMddHHmm timestamp in ``year``; cheaper than parsing it."""
    month_day_pattern = "(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])"
    invalid_day_pattern = "(?:02|04|06|09|11)31|0230" + (
        "" if calendar.isleap(year) else "|0229"
    )
    return matches_fully(
        code, f"(?!{invalid_day_pattern}){month_day_pattern}{_TIME_24H_PATTERN}"
    )


def parse_packed_time(code: Column, year: int = 1970) -> Column:
    """Parse a 24-hour MMddHHmm timestamp. The format has no year, so ``year`` supplies it."""
    timestamp = _make_timestamp(
        lit(year), *(_extract_int(code, start) for start in (1, 3, 5, 7))
    )
    return when(is_packed_time(code, year), timestamp)


def packed_month(code: Column) -> Column:
    """Extract the month from the first two characters of an MMddHHmm code, without validating the rest."""
    prefix = substring(code, 1, 2)
    return when(
        prefix.isin([f"{month:02}" for month in range(1, 13)]), prefix.try_cast("int")
    )


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert ``timestamp`` to a UTC ``timestamp_ntz``, truncated to whole seconds."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )
