"""Queries that run the LLM operators with production settings on the datasets in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, coalesce, col, crc32, lit, sha2, size

from millrace.llm import (
    decontamination,
    language,
    licenses,
    neighbors,
    pieces,
    sharding,
    similarity,
    token_files,
    toxicity,
)
from millrace.llm.datasets import load, get_tokenizer_path
from millrace.llm.sampling import in_fold
from millrace.scratch import scratch_path

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they round-trip to the original text."""
    return pieces.encode_documents(
        load(spark, data_dir, "documents"),
        pieces.SentencePieceCodec(get_tokenizer_path(PIECE_MODEL)),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's primary language and per-language spans, holding out 25% from training."""
    documents = load(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = language.detect_language(
        "text", language.train(documents.filter(~held_out))
    )
    tagged = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return tagged.select("doc_id", "held_out", "found.*")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% from training."""
    documents = load(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    prediction = toxicity.score_toxicity(
        "text",
        toxicity.train(documents, load(spark, data_dir, "labels").filter(~held_out)),
    )
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    predicted_label = (col("found.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "found.score", predicted_label, "found.spans"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping word count, plus a count and digest of matched items."""
    overlaps = decontamination.find_overlaps(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight shards balanced by byte size and return each document's shard and slot."""
    sharded = sharding.assign_shards(load(spark, data_dir, "documents"), n_shards=8)
    return sharding.write_shards(sharded, scratch_path(spark, "shards")).select(
        "doc_id",
        sharding.stored_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbors.find_nearest_neighbors(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document and the paragraphs that declare them."""
    return licenses.scan_licenses(
        load(spark, data_dir, "documents"), licenses.train_default_model(spark)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and the number of documents it is linked to."""
    return similarity.find_near_duplicate_groups(load(spark, data_dir, "documents"))


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as binary token files, read them back, and return each document's offset and checksum."""
    output_dir = scratch_path(spark, "token-files")
    token_files.write_token_files(
        load(spark, data_dir, "documents"),
        output_dir,
        get_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    tokenized = token_files.read_token_files(spark, output_dir, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
