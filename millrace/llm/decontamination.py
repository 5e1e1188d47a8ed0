"""Finding and removing passages of benchmark items in training documents, with built-in functions only.

The hashes of all benchmark windows are broadcast, and every window of every document is looked up
among them during the scan. Only the hits leave it, to be verified word by word; the texts are not
shuffled. A side is broadcast only after it has been measured, and is joined by a salted shuffle if it
is larger than ``broadcast_limit`` bytes.
"""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from millrace.llm.columns import document_key
from millrace.operators.columns import unique_column_name
from millrace.operators.joins import join_on
from millrace.scratch import materialize, materialize_with_cleanup

WINDOW_WORDS = 10
BROADCAST_LIMIT_BYTES = 512 << 20

# What parts words: all of ASCII but its letters and digits.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def _words(text: str) -> Column:
    """The lower-cased words. Turning all separators into blanks is much faster than matching a pattern."""
    separators = "".join(re.findall(f"[{_SEPARATORS}]", bytes(range(128)).decode()))
    normalized = translate(
        text, ascii_uppercase + separators, ascii_lowercase + " " * len(separators)
    )
    return array_remove(split(coalesce(normalized, lit("")), " "), "")


def _word_hashes(words: str) -> Column:
    return transform(words, lambda word: xxhash64(word)).alias("word_hashes")


def _window_hash(start: Column, width: Column, widest: int) -> Column:
    """The hash of ``width`` of the ``word_hashes``, so that no word is hashed once for each of its windows."""
    return xxhash64(
        *(when(width > i, get("word_hashes", start + (i - 1))) for i in range(widest))
    )


def _explode_ngrams(rows: DataFrame, width: Column) -> DataFrame:
    """One row per ``window`` of ``words``, with its ``start`` from 1. Fewer words than ``width`` are one window."""
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    return rows.withColumn("start", explode(starts)).withColumn(
        "window", F.slice("words", "start", width)
    )


def build_benchmark_ngrams(
    benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Each different ``window`` of the items' normalized words, with the ``item_ids`` that hold it, as text."""
    items = benchmark.select(
        col("item_id").cast("string"), _words("text").alias("words")
    )
    windows = _explode_ngrams(items, lit(window_words)).filter(size("window") > 0)
    return windows.groupBy("window").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )


def _find_candidate_matches(
    documents: DataFrame, windows: DataFrame, broadcast_limit: int
) -> DataFrame:
    """The documents' windows whose hashes are listed, and a row without a window so that no document is lost."""
    widths = sorted(
        width for (width,) in windows.select(size("window")).distinct().collect()
    ) or [1]
    listed_hash = _window_hash(lit(1), size("word_hashes"), widths[-1]).alias("hash")
    hashes = windows.select(_word_hashes("window")).select(
        listed_hash, lit(True).alias("listed")
    )
    texts = documents.select(
        "doc_id", document_key().alias("key"), _words("text").alias("words")
    )
    texts = texts.select(
        "*", _word_hashes("words"), size("words").cast("bigint").alias("n_words")
    )
    scanned = _explode_ngrams(
        texts.withColumn("width", explode(lit(widths))), col("width")
    )
    scanned = scanned.withColumn(
        "hash", _window_hash(col("start"), col("width"), widths[-1])
    )
    found = join_on(scanned, hashes, ["hash"], "left", "small", broadcast_limit).filter(
        "listed OR start = 1"
    )
    return found.select(
        "doc_id",
        "key",
        "n_words",
        "start",
        when(col("listed"), col("window")).alias("window"),
    )


def _consecutive_ranges(places: Column) -> Column:
    """Sorted different integers as stretches from ``first`` to ``last``."""
    firsts = F.filter(
        places, lambda place, i: ~get(places, i - 1).eqNullSafe(place - 1)
    )
    lasts = F.filter(places, lambda place, i: ~get(places, i + 1).eqNullSafe(place + 1))
    return zip_with(
        firsts,
        lasts,
        lambda first, last: struct(first.alias("first"), last.alias("last")),
    )


def _compute_overlaps(
    documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_limit: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("a window needs at least one word")

    def build() -> DataFrame:
        windows = materialize(
            build_benchmark_ngrams(benchmark, window_words), "windows"
        )
        probable = materialize(
            _find_candidate_matches(documents, windows, broadcast_limit), "hits"
        )
        verified = join_on(
            probable, windows, ["window"], "left", "small", broadcast_limit
        )
        covered = when(
            col("item_ids").isNotNull(),
            sequence("start", col("start") + size("window") - 1),
        )
        per_document = verified.groupBy("doc_id", "key", "n_words").agg(
            sort_array(array_distinct(flatten(collect_list(covered)))).alias("hit"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        n_hit = size("hit").cast("bigint").alias("n_hit")
        spans = _consecutive_ranges(col("hit")).alias("spans")
        return per_document.select("doc_id", "key", "n_words", n_hit, "item_ids", spans)

    return materialize_with_cleanup(documents.sparkSession, "overlaps", build)


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Report, per document, which of its words lie in a window of an item of ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII letters, digits and any other than ASCII characters, with A-Z lower-cased. An
    item with fewer words than a window is one window, and an item without words has none. The result has
    ``doc_id``, ``n_words``, ``n_hit``, the sorted ``item_ids`` and the hit ``spans`` as word numbers from 1.

    A null text has no words. Rows equal in id and text give one row, and a null id is an id like any
    other. An item with a null id hits words but is not listed.
    """
    return _compute_overlaps(documents, benchmark, window_words, broadcast_limit).drop(
        "key"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """The rows in which ``find_overlaps`` hits no word. Null and empty texts stay; repeated rows fare alike."""
    key = unique_column_name(documents, "key")
    hit = _compute_overlaps(documents, benchmark, window_words, broadcast_limit).filter(
        "n_hit > 0"
    )
    keyed = documents.withColumn(key, document_key())
    return join_on(
        keyed,
        hit.select(col("key").alias(key)),
        [key],
        "left_anti",
        "small",
        broadcast_limit,
    ).drop(key)


def remove_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """All rows, with each hit word and the separators after it cut from ``text``. The rest is untouched."""
    key, spans, pieces = (
        unique_column_name(documents, stem) for stem in ("key", "spans", "pieces")
    )
    hit = _compute_overlaps(documents, benchmark, window_words, broadcast_limit).filter(
        "n_hit > 0"
    )
    hit = hit.select(col("key").alias(key), col("spans").alias(spans))
    rows = join_on(
        documents.withColumn(key, document_key()),
        hit,
        [key],
        "left",
        "small",
        broadcast_limit,
    )
    word_and_tail = regexp_extract_all(
        "text", lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0
    )
    rows = rows.withColumn(pieces, when(col(spans).isNotNull(), word_and_tail))
    kept = zip_with(
        array_prepend(col(spans)["last"], 0),
        array_append(col(spans)["first"], size(pieces) + 1),
        lambda after, before: F.slice(pieces, after + 1, before - after - 1),
    )
    shortened = concat(
        regexp_extract("text", f"^[{_SEPARATORS}]*", 0), array_join(flatten(kept), "")
    )
    text = when(col(spans).isNotNull(), shortened).otherwise(col("text"))
    return rows.withColumn("text", text).drop(key, spans, pieces)
