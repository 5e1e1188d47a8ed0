"""Write a corpus as a single stream of token ids in compact binary files, and read it back.

Token ids are replaced by their corpus-wide frequency ranks, so most fit in a single data byte.
The output folder contains:

    ranking.bin    token ids by descending frequency
    *.tok          blocks of complete documents (see ``token_blocks``)
    index/         Parquet, one row per block, where ``start`` is the block's token offset in the stream

Only files listed in the index belong to the dataset. Each task attempt writes to a unique file name and Spark
commits the index last, so neither a lost executor nor an aborted job can corrupt the stream.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, posexplode
from tokenizers import Tokenizer

from millrace.llm.batches import (
    chunk_batches,
    configure_arrow_batch_size,
    split_ranges_by_size,
    sanitize_utf8,
)
from millrace.llm.columns import long_array, get_shuffle_partitions
from millrace.llm.ragged import Ragged, RowFunctionCache
from millrace.llm.splitters import KeyHistogram, range_partition_id
from millrace.llm.token_blocks import TokenBlock, serialize_block, read_block
from millrace.operators.joins import estimate_size_bytes
from millrace.scratch import scratch_scope, materialize
from millrace.sources import filesystem

TOKENS_PER_FILE = 1 << 27

_ENCODED_SCHEMA = (
    "doc_id bigint, n_tokens bigint, token_ids binary, counts array<bigint>"
)
_INDEX_SCHEMA = (
    "start bigint, n_tokens bigint, first_doc_id bigint, file string, offset bigint"
)
_TASK_TEXT_BYTES = 256 << 20
_WORD_CACHE_BYTES = 10 << 20
_BYTES_PER_CALL = 2 << 10
_SEPARATOR = "\x01"
_WHITESPACE_TEST_TEXT = (
    " It's  one\ttext,\r\nwith 12 3 kinds\n\nof . . spacing \x0b\x0ćé "
)


class TextEncoder:
    """Encodes texts with a tokenizer from the ``tokenizers`` library, without adding special tokens.

    If the tokenizer treats whitespace only as a word separator, each distinct word is encoded once per task.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = RowFunctionCache(self._encode_words, _WORD_CACHE_BYTES)
        sample = pa.array([_WHITESPACE_TEST_TEXT])
        self.by_words = np.array_equal(
            self._encode_by_words(sample).values, self._encode_whole(sample).values
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        return Ragged.from_lists(
            pa.array(map(self._ids, texts.to_pylist()), pa.list_(pa.uint32()))
        )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words in separator-delimited batches, or one at a time if the separator token is ambiguous."""
        suffix = np.frombuffer(f" {_SEPARATOR} ".encode(), np.uint8)
        ids = []
        content = np.insert(
            words.values,
            np.repeat(words.offsets[1:], len(suffix)),
            np.tile(suffix, len(words)),
        )
        delimited = Ragged.from_lengths(content, words.lengths + len(suffix))
        for start, stop in split_ranges_by_size(delimited.lengths, _BYTES_PER_CALL):
            ids += self._ids(delimited.rows(start, stop).values.tobytes().decode())
        ids = np.array(ids, np.uint32)
        separator_ids = self._ids(_SEPARATOR)
        is_separator = np.isin(ids, separator_ids)
        if len(separator_ids) != 1 or is_separator.sum() != len(words):
            return self._encode_whole(words.to_binary(pa.string()))
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).keep(
            ~is_separator
        )

    def _encode_by_words(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts)
        return self._words(Ragged.from_binary(words.flatten())).joined(
            words.offsets.to_numpy()
        )

    def __call__(self, texts: pa.Array) -> Ragged:
        texts = texts.fill_null("")
        return (
            self._encode_by_words(texts) if self.by_words else self._encode_whole(texts)
        )


def _partition_for_encoding(documents: DataFrame) -> DataFrame:
    """Coalesce ids and texts into full task waves, with partitions large enough to benefit from the word cache."""
    texts = documents.select("doc_id", "text")
    n_cores = documents.sparkSession.sparkContext.defaultParallelism
    n_waves = max(math.ceil(estimate_size_bytes(texts) / _TASK_TEXT_BYTES / n_cores), 1)
    return texts.select(
        col("doc_id").cast("bigint"), sanitize_utf8("text").alias("text")
    ).coalesce(n_waves * n_cores)


def _encode_batches(
    encoder: TextEncoder, end_id: int, n_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator:
    """Yield each document's fixed-width token ids, then a final row with only the task's per-token ``counts``."""
    counts = np.zeros(n_ids, np.int64)
    counts_type = pa.list_(pa.int64())
    for chunk in chunk_batches(batches, "text"):
        tokens = encoder(chunk["text"])
        ids = Ragged.from_lengths(
            np.insert(tokens.values, tokens.offsets[1:], end_id), tokens.lengths + 1
        )
        counts += np.bincount(ids.values, minlength=n_ids)
        packed = Ragged(
            ids.values.astype(_token_id_dtype(n_ids)), ids.offsets
        ).to_binary()
        encoded = {
            "doc_id": chunk["doc_id"],
            "n_tokens": ids.lengths,
            "token_ids": packed,
        }
        yield pa.record_batch({**encoded, "counts": pa.nulls(len(chunk), counts_type)})
    null_columns = {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
    yield pa.record_batch(
        {
            **{name: pa.nulls(1, dtype) for name, dtype in null_columns.items()},
            "counts": [counts],
        }
    )


def _token_id_dtype(n_ids: int) -> str:
    return "<u2" if n_ids <= 1 << 16 else "<u4"


def _rank_ids_by_frequency(encoded: DataFrame) -> np.ndarray:
    """Return all token ids by descending frequency, breaking ties by ascending id."""
    counts = (
        encoded.select(posexplode("counts").alias("id", "n"))
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    return (
        counts.toArrow()
        .sort_by([("n", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype("<u4")
    )


def _partition_by_file(encoded: DataFrame, tokens_per_file: int) -> DataFrame:
    """Range-partition into one sorted partition per file, adding its exact token offset as ``file_start``."""
    df = encoded.filter("n_tokens IS NOT NULL").drop("counts")
    key = coalesce("doc_id", lit(-(1 << 63)))
    histogram = KeyHistogram(df, key, col("n_tokens"))
    n_files = max(
        math.ceil(histogram.total_bytes / tokens_per_file),
        get_shuffle_partitions(df.sparkSession),
    )
    splitters = histogram.separating(
        histogram.splitters(histogram.equal_ranges(n_files, 0.1))
    )
    df = df.withColumn("file", range_partition_id(key, splitters)).repartitionById(
        len(splitters) + 1, "file"
    )
    starts = long_array([0, *(splitter.bytes_below for splitter in splitters)])
    return df.sortWithinPartitions("doc_id", "n_tokens", "token_ids").withColumn(
        "file_start", starts[col("file")]
    )


def _resolve_path(folder: str, filename: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(f"{folder}/{filename}", safe="/:@"))


def _write_file(
    folder: str, rank_of_id: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = chunk_batches(batches, "token_ids")
    if (first_chunk := next(chunks, None)) is None:
        return
    start = first_chunk["file_start"][0].as_py()
    index_entries = []
    filename = f"{start:016d}-{uuid.uuid4().hex}.tok"
    fs, path = _resolve_path(folder, filename)
    with fs.open_output_stream(path) as file:
        for chunk in chain([first_chunk], chunks):
            doc_ids, ids = chunk["doc_id"], Ragged.from_binary(
                chunk["token_ids"], _token_id_dtype(len(rank_of_id))
            )
            location = {
                "first_doc_id": doc_ids.take([0]),
                "file": [filename],
                "offset": [file.tell()],
            }
            index_entries.append(
                {"start": [start], "n_tokens": [len(ids.values)], **location}
            )
            block = TokenBlock(
                doc_ids.fill_null(0).to_numpy(),
                doc_ids.null_count,
                ids.lengths,
                ids.values,
            )
            file.write(serialize_block(block, rank_of_id))
            start += len(ids.values)
    yield from map(pa.record_batch, index_entries)


def write_token_files(
    documents: DataFrame,
    output_path: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the tokens to a new folder by ascending ``doc_id``.

    ``output_path`` must be on a file system accessible to both Spark and pyarrow. Null text is treated as
    empty and encodes to just ``end_id``. Null ids sort first, ties on id put the shorter document first, and
    duplicate rows are all written. ``tokens_per_file`` is an approximate upper bound on file size. Empty
    input produces an empty index.
    """
    spark = documents.sparkSession
    if end_id < 0:
        raise ValueError("a token id cannot be negative")
    filesystem.require_absent(spark, output_path)
    folder = filesystem.qualify_path(spark, output_path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    n_ids = max(end_id, *tokenizer.get_vocab().values()) + 1
    configure_arrow_batch_size(spark)
    with scratch_scope():
        encode = partial(_encode_batches, TextEncoder(tokenizer), end_id, n_ids)
        encoded = materialize(
            _partition_for_encoding(documents).mapInArrow(encode, _ENCODED_SCHEMA),
            "tokens",
            "zstd",
        )
        ranking = _rank_ids_by_frequency(encoded)
        fs, path = _resolve_path(folder, "ranking.bin")
        fs.create_dir(path.rpartition("/")[0])
        with fs.open_output_stream(path) as file:
            file.write(ranking.tobytes())
        write = partial(_write_file, folder, np.argsort(ranking).astype(np.uint32))
        _partition_by_file(encoded, tokens_per_file).mapInArrow(
            write, _INDEX_SCHEMA
        ).write.parquet(f"{folder}/index")


def _read_blocks(
    folder: str, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = _resolve_path(folder, "ranking.bin")
    with fs.open_input_file(path) as file:
        ranking = np.frombuffer(file.read(), "<u4")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path.rpartition('/')[0]}/{entry['file']}") as file:
            file.seek(entry["offset"])
            block = read_block(file, ranking)
        ids = Ragged.from_lengths(block.token_ids.view("<i4"), block.lengths)
        yield pa.record_batch(
            {
                "doc_id": pa.array(
                    block.doc_ids, mask=np.arange(len(ids)) < block.n_without_id
                ),
                "start": entry["start"] + ids.offsets[:-1],
                "n_tokens": block.lengths,
                "token_ids": ids.to_binary() if packed else ids.to_lists(),
            }
        )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``token_ids``.

    Token ids are returned as an array or, if ``packed`` is set, as binary little-endian 32-bit integers.
    A corrupt file fails the read.
    """
    index = (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .repartition(get_shuffle_partitions(spark), "start")
    )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {'binary' if packed else 'array<int>'}"
    return index.mapInArrow(
        partial(_read_blocks, filesystem.qualify_path(spark, folder), packed), schema
    )
