"""Tokenization and chunking of documents to fit the training sequence length."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, posexplode

from weftmart.llm.byte_bpe import ID_BYTES
from weftmart.llm.word_encoder import WordEncoder
from weftmart.llm.workers import BATCH_BYTES, broadcast_vocabulary, map_texts, resident

# Each batch is pre-tokenized in one pass, and larger batches have a lower share of distinct words.
_SLICE_BYTES = 2 * BATCH_BYTES


def cut_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and packed ``tokens`` per chunk.
    Text is encoded with the ``tokenizers`` file, without special tokens, and ``end_id`` is appended,
    so null or empty text produces one single-token chunk. Only documents longer than ``capacity``
    are split, into full chunks and a remainder. Rows are processed independently, regardless of id,
    and other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)
    eos_token = end_id.to_bytes(ID_BYTES, "little")
    chunk_bytes = capacity * ID_BYTES

    def tokenize_and_chunk(texts: list[bytes]) -> Iterator[list[bytes]]:
        for token_ids in resident(WordEncoder, vocabulary.value).encode(texts):
            tokens = token_ids + eos_token
            yield [
                tokens[start : start + chunk_bytes]
                for start in range(0, len(tokens), chunk_bytes)
            ]

    return (
        docs.select(
            "doc_id",
            map_texts("text", tokenize_and_chunk, "array<binary>", _SLICE_BYTES).alias(
                "pieces"
            ),
        )
        .select("doc_id", posexplode("pieces").alias("piece", "tokens"))
        .select(
            "doc_id",
            "piece",
            (col("piece").cast("bigint") * capacity).alias("start"),
            expr(f"length(tokens) DIV {ID_BYTES}").alias("length"),
            "tokens",
        )
    )
