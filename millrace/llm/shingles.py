"""Convert documents to sets of hashed word shingles and sort each set by frequency, rarest first.

Shingles are 64-bit hashes. For shuffles they are packed into binary values, thousands per row.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, inline, log2, size

from millrace.llm.batches import (
    make_struct_list_array,
    chunk_batches,
    configure_arrow_batch_size,
)
from millrace.llm.columns import get_shuffle_partitions
from millrace.llm.ragged import Ragged, run_start_mask, find_sorted, mix, ranges

BUCKET_SHINGLES = 1 << 20

_SUMMARY = "doc_id long, text_hash long, size long, fingerprint binary, common array<struct<shingle long, count long>>"
_LEAST_COUNT_IN_PORTION = 3
_LEAST_HOT_COUNT = 1_000
_MOST_HOT_SHINGLES = 2_000_000


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct shingles, sorted. A text of 1 to ``width - 1`` words yields one shingle.

    Words are split on ASCII whitespace, and only A-Z are lowercased.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = tokens.flatten().dictionary_encode()
    vocabulary = Ragged.from_binary(encoded.dictionary)
    word_ids = encoded.indices.to_numpy()
    words = Ragged(vocabulary.hashes()[word_ids], tokens.offsets.to_numpy()).keep(
        (vocabulary.lengths > 0)[word_ids]
    )

    padded = np.insert(words.values, np.repeat(words.offsets[1:], width - 1), 0)
    hashes = mix(padded)
    for shift in range(1, width):
        hashes = mix(hashes[:-1] + padded[shift:])
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    sets = Ragged.from_lengths(hashes.view(np.int64)[ranges(starts, counts)], counts)
    for row in range(len(sets)):
        sets[row].sort()
    return sets.keep(run_start_mask(sets.values) | (sets.positions() == 0))


def _summarize_batches(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "text"):
        sets = build_shingle_sets(chunk["text"], width)
        shingles, counts = np.unique(sets.distinct()[0].values, return_counts=True)
        is_common = counts >= _LEAST_COUNT_IN_PORTION
        common_offsets = np.append(0, np.full(len(sets), is_common.sum()))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "size": sets.lengths,
                "fingerprint": [
                    hashlib.blake2b(sets[row], digest_size=16).digest()
                    for row in range(len(sets))
                ],
                "common": make_struct_list_array(
                    common_offsets, shingle=shingles[is_common], count=counts[is_common]
                ),
            }
        )


def summarize_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute the shingle set ``size`` and 128-bit ``fingerprint`` for rows of ``doc_id``, ``text_hash`` and ``text``.

    The first row of each chunk also lists, in ``common``, the shingles that occur in several of the chunk's sets.
    """
    configure_arrow_batch_size(texts.sparkSession)
    return texts.mapInArrow(partial(_summarize_batches, width), _SUMMARY)


def find_hot_shingles(summaries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingles frequent enough to skew a bucket, sorted, with a lower bound on each one's count.

    The list is capped. It only affects where shingles are counted and how they are ordered, never which documents match.
    """
    counts = (
        summaries.select(inline("common"))
        .groupBy("shingle")
        .agg(F.sum("count").alias("count"))
    )
    counts = counts.filter(col("count") >= _LEAST_HOT_COUNT).withColumn(
        "magnitude", floor(log2("count"))
    )
    histogram = sorted(counts.groupBy("magnitude").count().collect(), reverse=True)
    running_totals = accumulate(n_shingles for _, n_shingles in histogram)
    top_magnitudes = [
        magnitude
        for (magnitude, _), total in zip(histogram, running_totals)
        if total <= _MOST_HOT_SHINGLES
    ]
    table = (
        counts.filter(col("magnitude").isin(top_magnitudes))
        .toArrow()
        .sort_by("shingle")
    )
    return table["shingle"].to_numpy(), table["count"].to_numpy()


def _pack_buckets(
    keys: np.ndarray, n_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Hash-partition values by ``keys``, returning one row per bucket with each column's values packed as bytes."""
    buckets = (mix(keys) % np.uint64(n_buckets)).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    packed = {
        name: Ragged(values[order], np.append(starts, len(keys))).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def _unpack_column(bucket: pa.Table, column: str, dtype: type = np.int64) -> np.ndarray:
    return Ragged.from_binary(bucket[column].combine_chunks(), dtype).values


def _bucket_shingles(
    width: int, n_buckets: int, hot: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    for chunk in chunk_batches(batches, "text"):
        sets = build_shingle_sets(chunk["text"], width)
        ids = np.repeat(chunk["doc_id"].to_numpy(), sets.lengths)
        keys = np.where(find_sorted(hot, sets.values) < 0, sets.values, ids)
        yield _pack_buckets(keys, n_buckets, shingles=sets.values, ids=ids)


def _count_bucket_shingles(
    bucket: pa.Table, n_buckets: int, hot: np.ndarray, hot_counts: np.ndarray
) -> pa.Table:
    """Count a bucket's shingles, keep those that occur in multiple sets, and re-bucket them by set id."""
    shingles = _unpack_column(bucket, "shingles")
    unique_shingles, inverse, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    hot_indices = find_sorted(unique_shingles, hot)
    counts[hot_indices[hot_indices >= 0]] = hot_counts[hot_indices >= 0]
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)[inverse]
    is_shared = counts > 1
    ids = _unpack_column(bucket, "ids")[is_shared]
    return pa.table(
        _pack_buckets(
            ids,
            n_buckets,
            shingles=shingles[is_shared],
            ids=ids,
            counts=counts[is_shared],
        )
    )


def _order_by_rarity(bucket: pa.Table) -> pa.Table:
    shingles = _unpack_column(bucket, "shingles")
    ids = _unpack_column(bucket, "ids")
    order = np.lexsort((shingles, _unpack_column(bucket, "counts", np.uint32), ids))
    shingles, ids = shingles[order], ids[order]
    is_set_start = run_start_mask(ids)
    sets = Ragged(shingles, np.append(np.flatnonzero(is_set_start), len(ids))).keep(
        is_set_start | run_start_mask(shingles)
    )
    return pa.table({"id": ids[is_set_start], "shingles": sets.to_lists()})


def with_shared_shingles(
    texts: DataFrame,
    sets: DataFrame,
    hot: tuple[np.ndarray, np.ndarray],
    width: int,
    min_shared_percent: int,
) -> DataFrame:
    """Add to ``sets`` (``id``, ``size``, ...) the ``shingles`` each one shares with other sets, rarest first.

    ``texts`` holds the text of each set, keyed by ``doc_id``. Shingles unique to one set cannot contribute to an
    overlap and are dropped, as are sets that share less than ``min_shared_percent`` of their shingles. Shingles
    are counted in buckets of bounded size, with the ``hot`` ones spread across all buckets to avoid skew.
    """
    n_shingles = sets.agg(F.sum("size")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(sets.sparkSession),
        math.ceil(n_shingles / BUCKET_SHINGLES),
    )
    assign_buckets = partial(_bucket_shingles, width, n_buckets, hot[0])
    buckets = texts.select("doc_id", "text").mapInArrow(
        assign_buckets, "bucket long, shingles binary, ids binary"
    )
    counted = buckets.groupBy("bucket").applyInArrow(
        lambda bucket: _count_bucket_shingles(bucket, n_buckets, *hot),
        "bucket long, shingles binary, ids binary, counts binary",
    )
    ordered = counted.groupBy("bucket").applyInArrow(
        _order_by_rarity, "id long, shingles array<long>"
    )
    return sets.join(ordered, "id").filter(
        100 * size("shingles").cast("long") >= min_shared_percent * col("size")
    )
