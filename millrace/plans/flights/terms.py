"""Thresholds and labels shared by all flight reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

from millrace.functions.conditions import first_matching_label

ROUTE_COLUMNS = ("origin", "destination")

# The hub airports.
HUBS = ("SEA", "SFO", "JFK", "DEN", "ORD", "LAX", "ATL")

# Delay thresholds, in minutes, used to label flights.
ON_TIME_MINUTES = 10
SHORT_DELAY_MINUTES = 60
LONG_DELAY_MINUTES = 120
VERY_LONG_DELAY_MINUTES = 360

# Late departures from SEA to SFO on 1 January before 10:00.
NEW_YEAR_MORNING_FILTER = (
    "origin = 'SEA' AND destination = 'SFO' AND date_code LIKE '01010%' AND delay > 0"
)


def is_delayed() -> Column:
    """Return whether the delay exceeds the on-time threshold, or null if the delay is null."""
    return col("delay") > ON_TIME_MINUTES


def delay_band(delay: Column) -> Column:
    """Return the band label for a delay. A null delay falls through to 'Early'."""
    bands = {
        "Very Long Delays": delay > VERY_LONG_DELAY_MINUTES,
        "Long Delays": delay >= LONG_DELAY_MINUTES,
        "Short Delays": delay >= SHORT_DELAY_MINUTES,
        "Tolerable Delays": delay > 0,
        "No Delays": delay == 0,
    }
    return first_matching_label(bands, otherwise="Early")
