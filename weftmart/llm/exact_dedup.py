"""Exact document deduplication that shuffles only candidate duplicates.

Texts are compared by SHA-256 without normalisation, and null text is treated as empty. Within each
duplicate group, the document with the largest ``doc_id`` is kept; null ids sort lowest.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, max_by, sha2, struct

from weftmart.llm.bloom import flag_possible_duplicates
from weftmart.llm.workers import encode_utf8
from weftmart.operators.joins import salted_lookup
from weftmart.sources.scratch import materialize


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Duplicate rows each count towards ``group_size`` and get the same ``kept`` flag. The full text
    is hashed and other columns are ignored. Empty input produces an empty result.
    """
    hashes = materialize(
        docs.select("doc_id", sha2(encode_utf8("text"), 256).alias("text_sha256"))
    )
    flagged = flag_possible_duplicates(hashes, "text_sha256", "suspect")
    candidates = materialize(flagged.filter("suspect"))
    groups = candidates.groupBy("text_sha256").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    singleton_columns = {"keep_id": col("doc_id"), "group_size": lit(1).cast("bigint")}
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return (
        salted_lookup(candidates, groups, ["text_sha256"], "doc_id")
        .unionByName(flagged.filter("NOT suspect").withColumns(singleton_columns))
        .select("doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256")
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row per distinct text, with all its columns. Identical rows are deduplicated too.

    Partial aggregation emits one row per text per task, so heavily duplicated texts cause no skew.
    """
    hashed = docs.select(
        struct("*").alias("row"), sha2(encode_utf8("text"), 256).alias("sha256")
    )
    flagged = flag_possible_duplicates(hashed, "sha256", "suspect")
    max_id_row = max_by("row", struct("row.doc_id")).alias("row")
    deduplicated = flagged.filter("suspect").groupBy("sha256").agg(max_id_row)
    return (
        flagged.filter("NOT suspect")
        .select("row.*")
        .union(deduplicated.select("row.*"))
    )
