"""Queries that run the corpus operators with standard settings on a data directory.

The directory contains ``documents.parquet`` and ``labels.parquet``. Results hold digests instead of
texts and token ids, so two runs can be compared without storing another copy of the corpus.
Vocabularies are read from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, length, lit, sha2, size

from weftmart.llm.byte_bpe import encode_and_decode
from weftmart.llm.exact_dedup import exact_duplicate_groups
from weftmart.llm.near_dedup import near_duplicate_groups
from weftmart.llm.packing import pack_chunks
from weftmart.llm.pieces import cut_pieces
from weftmart.llm.repeats import remove_duplicate_substrings
from weftmart.llm.sharding import assign_shards
from weftmart.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity, score_toxicity
from weftmart.llm.workers import encode_utf8

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
EOS_TOKEN_ID = 1
NEAR_DUPLICATE_PERCENT = 85
NUM_SHARDS = 24
GENERIC_SECRETS = ("assign", "access", "hex")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all columns of the documents table in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, holding out 20% for testing."""
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out()
    )
    return fit_toxicity(read_documents(spark, data_dir), train_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = score_toxicity(
        _read_texts(spark, data_dir), toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its tokens and decoded text."""
    ranks_path = _resolve_vocabulary_path(tokenizer_dir, BYTE_RANKS_FILE)
    return encode_and_decode(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        "n_tokens",
        sha2("tokens", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each chunk of ``docs`` to a training sequence, with a checksum of its token ids."""
    tokenizer_path = _resolve_vocabulary_path(tokenizer_dir, WORD_TOKENIZER_FILE)
    chunks = cut_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, EOS_TOKEN_ID)
    with_checksums = chunks.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return pack_chunks(with_checksums, SEQUENCE_TOKENS)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_texts(spark, data_dir), tokenizer_dir)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return remove_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is kept."""
    return exact_duplicate_groups(_read_texts(spark, data_dir))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether the document is kept."""
    return near_duplicate_groups(_read_texts(spark, data_dir), NEAR_DUPLICATE_PERCENT)


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and stored size (text bytes plus an 8-byte id).

    Shards are balanced by row count, so adding a shard would redistribute all rows.
    """
    doc_metadata = read_documents(spark, data_dir).select(
        "doc_id",
        (length(encode_utf8("text")).cast("bigint") + 8).alias("size"),
        crc32(encode_utf8("text")).alias("text_crc32"),
    )
    return assign_shards(doc_metadata, NUM_SHARDS, order=doc_metadata.columns).select(
        *doc_metadata.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _resolve_vocabulary_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
