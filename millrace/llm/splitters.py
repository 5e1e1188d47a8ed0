"""Histogram sort: find range partition boundaries for target partition sizes before shuffling any rows.

Each round computes the exact byte counts between candidate keys across all partitions, and the next round
refines the histogram wherever a target is still unmet. Only these counts are collected to the driver.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    count,
    explode,
    get,
    lit,
    shiftright,
    when,
)

from millrace.llm.columns import long_array
from millrace.scratch import materialize

# Each round splits every unresolved range into up to 2**6 bins, or fewer if the total would exceed 2**19.
_PROBE_BITS = 6
_ROUND_BITS = 19


class Splitter(NamedTuple):
    """A partition boundary key, with the exact byte and row counts for all smaller keys."""

    key: int
    bytes_below: int
    rows_below: int


class SplitterTarget(NamedTuple):
    """The target number of bytes below a splitter, and the allowed error in bytes."""

    bytes_below: float
    tolerance: float

    def miss(self, splitter: Splitter) -> float:
        """Return the absolute error of ``splitter`` in bytes."""
        return abs(splitter.bytes_below - self.bytes_below)


class KeyHistogram:
    """The key and size of every row, materialized once to avoid rescanning the input in each round.

    ``key`` must be a 64-bit integer and ``size`` a positive 64-bit integer. Neither may be null.
    """

    def __init__(self, df: DataFrame, key: Column, size: Column):
        self._weights = materialize(
            df.select(key.alias("key"), size.alias("size")), "keys"
        )
        stats = self._weights.agg(
            F.min("key"), F.max("key"), count("*"), F.sum("size"), F.max("size")
        ).first()
        self._least, self._greatest, self.n_rows, self.total_bytes, self.largest_row = (
            x or 0 for x in stats
        )

    def _probe(
        self, lows: Sequence[Splitter], range_bits: int | None, bin_bits: int
    ) -> list[Splitter]:
        """Return a splitter per non-empty bin of ``2**bin_bits`` keys in the ``2**range_bits`` keys from each low."""
        weights = self._weights
        if range_bits is not None:
            ranges = long_array(low.key >> range_bits for low in lows)
            ranges = weights.sparkSession.range(1).select(
                explode(ranges).alias("range")
            )
            weights = weights.join(
                broadcast(ranges),
                shiftright("key", range_bits) == col("range"),
                "left_semi",
            )
        bins = sorted(
            weights.groupBy(shiftright("key", bin_bits))
            .agg(F.sum("size"), count("*"))
            .collect()
        )
        probes = []
        boundary_keys = [low.key for low in lows[1:]]
        for range_idx, range_bins in groupby(
            bins, lambda row: bisect_right(boundary_keys, row[0] << bin_bits)
        ):
            _, n_bytes, n_rows = lows[range_idx]
            for bin_id, bin_bytes, bin_rows in range_bins:
                probes.append(Splitter(bin_id << bin_bits, n_bytes, n_rows))
                n_bytes = n_bytes + bin_bytes
                n_rows = n_rows + bin_rows
        return probes

    def splitters(self, targets: Sequence[SplitterTarget]) -> list[Splitter]:
        """Find a splitter within tolerance for each target, falling back to the closest one the keys allow."""
        full_range = Splitter(self._least, 0, 0), Splitter(
            self._greatest + 1, self.total_bytes, self.n_rows
        )
        brackets = dict.fromkeys(targets, full_range)

        def get_pending_targets() -> list[SplitterTarget]:
            return [
                target
                for target, (low, high) in brackets.items()
                if min(target.miss(low), target.miss(high)) > target.tolerance
                and high.rows_below - low.rows_below > 1
            ]

        range_bits = None
        bin_bits = (self._greatest - self._least).bit_length()
        while bin_bits and (pending := get_pending_targets()):
            lows, highs = (
                sorted(set(bounds))
                for bounds in zip(*(brackets[target] for target in pending))
            )
            bin_bits -= min(
                max(_ROUND_BITS - len(lows).bit_length(), 1), _PROBE_BITS, bin_bits
            )
            probes = sorted(self._probe(lows, range_bits, bin_bits) + highs)
            for target in pending:
                upper_idx = bisect_right(
                    probes, target.bytes_below, key=lambda probe: probe.bytes_below
                )
                brackets[target] = probes[upper_idx - 1], probes[upper_idx]
            range_bits = bin_bits
        return [min(brackets[target], key=target.miss) for target in targets]

    def equal_ranges(self, n_ranges: int, tolerance: float) -> list[SplitterTarget]:
        """Return equal-size targets, allowing an error of ``tolerance`` times the range size or half the largest row."""
        range_bytes = self.total_bytes / n_ranges
        return [
            SplitterTarget(
                range_bytes * i, max(range_bytes * tolerance, self.largest_row / 2)
            )
            for i in range(1, n_ranges)
        ]

    def separating(self, splitters: Sequence[Splitter]) -> list[Splitter]:
        """Sort the splitters, dropping any that would create an empty range."""
        return sorted(
            {
                s.rows_below: s for s in splitters if 0 < s.rows_below < self.n_rows
            }.values()
        )


def range_partition_id(key: Column, splitters: Sequence[Splitter]) -> Column:
    """Compute the partition id, the number of sorted splitters at or below ``key``, using binary search."""
    keys = long_array(splitter.key for splitter in splitters)
    steps = lit([1 << bit for bit in reversed(range(len(splitters).bit_length() or 1))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc
        + when(get(keys, acc + step - 1) <= key, step).otherwise(0),
    )
