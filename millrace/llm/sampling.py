"""Size-bounded sampling of labeled documents for training the taggers."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    desc,
    explode,
    lit,
    octet_length,
    xxhash64,
)

from millrace.llm.batches import sanitize_utf8
from millrace.llm.columns import long_array
from millrace.scratch import scratch_scope, materialize


@dataclass(frozen=True)
class SampleBounds:
    """Upper limits on the number of documents, text bytes and distinct labels in a training sample."""

    documents: int
    text_bytes: int
    labels: int = 200


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def draw_stratified_sample(
    documents: DataFrame, labels: DataFrame, bounds: SampleBounds
) -> tuple[list[Row], dict]:
    """Return a roughly label-balanced sample of distinct, untruncated texts and the total document count per label.

    ``labels`` has ``doc_id``, ``label`` and any extra columns. The returned rows have ``text`` and all of
    those columns except ``doc_id``. Null ids, labels and texts are skipped, as is any text that exceeds the
    remaining byte budget. If there are too many labels, the most frequent are kept. The sample and its
    order are independent of input partitioning.
    """
    labels = labels.filter(col("label").isNotNull()).join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    counts = dict(
        labels.groupBy("label")
        .count()
        .orderBy(desc("count"), "label")
        .limit(bounds.labels)
        .collect()
    )
    if not counts:
        return [], counts
    label_count = create_map(
        *(lit(item) for entry in counts.items() for item in entry)
    )[col("label")]
    approx_rank = (xxhash64("doc_id") / 2.0**64 + 0.5) * label_count
    sampled_labels = (
        labels.withColumn("place", approx_rank)
        .filter(col("place") < bounds.documents)
        .distinct()
    )
    sampled_labels = sampled_labels.orderBy("place", "label").limit(bounds.documents)

    columns = ["text", *(name for name in labels.columns if name != "doc_id")]
    texts = (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .filter(col("text").isNotNull())
    )
    texts = (
        texts.withColumn("text", sanitize_utf8("text"))
        .groupBy(*columns)
        .agg(F.min("place").alias("place"))
    )
    with scratch_scope():
        texts = materialize(texts.withColumn("key", xxhash64(*columns)), "sample")
        keys, remaining_bytes = [], bounds.text_bytes
        sizes = (
            texts.select("place", "key", octet_length("text"))
            .orderBy("place", "key")
            .limit(bounds.documents)
        )
        for _, key, size in sizes.collect():
            if size <= remaining_bytes:
                keys.append(key)
                remaining_bytes -= size
        selected_keys = documents.sparkSession.range(1).select(
            explode(long_array(keys)).alias("key")
        )
        rows = (
            texts.join(broadcast(selected_keys), "key", "left_semi")
            .select(*columns)
            .collect()
        )
    return (
        sorted(
            rows, key=lambda row: (zlib.crc32(row.text.encode()), row.text, row.label)
        ),
        counts,
    )
