"""Small test corpora. All text, including insults and credentials, is synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from weftmart.cross_checks import cross_check_sql

# Column names the operators use internally, added to inputs to test for name collisions.
CONFLICTING_COLUMNS = """
    row bytes score weight tokens secrets sha256 suspect set node component bucket variant anchor
    shard slot length piece rank fingerprint kept _salt _word ________
""".split()


def random_text(seed: int, num_words: int) -> str:
    """Generate space-separated random words, some with accented characters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abdeghiklmnoprstuéñ", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, random_text(1, 60)),
    (4, random_text(1, 60)),
    (5, random_text(1, 60)),
    (None, random_text(2, 40)),
    (None, None),
    (-7, "Ünï 😀 漢字 \x00 İ\u00a0x\u2028 it's <|endoftext|> e\u0301"),
    (2**63 - 1, random_text(3, 40_000)),
    (9, "a" * 70_000),
    (10, "one"),
]


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a (doc_id, text) DataFrame, adding ``CONFLICTING_COLUMNS`` and a dotted column name."""
    df = spark.createDataFrame(_documents_table(rows), "doc_id bigint, text string")
    extra_columns = {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b"]}
    return df.repartition(num_partitions).withColumns(extra_columns)


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], labels: Sequence[tuple] = ()
) -> str:
    """Write documents and (doc_id, toxic) labels as Parquet and return the directory path."""
    lengths = pa.array([text and len(text) or None for _, text in rows], pa.int64())
    table = _documents_table(rows).append_column(
        "lang", pa.nulls(len(rows), pa.string())
    )
    pq.write_table(
        table.append_column("n_chars", lengths), data_dir / "documents.parquet"
    )
    label_rows = [{"doc_id": doc_id, "toxic": toxic} for doc_id, toxic in labels]
    schema = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})
    pq.write_table(
        pa.Table.from_pylist(label_rows, schema), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_texts_by_id(data_dir: str) -> dict[int, str]:
    """Read texts keyed by document ID, replacing nulls with empty strings."""
    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    return {
        doc_id: text or ""
        for doc_id, text in zip(table["doc_id"], table["text"], strict=True)
    }


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named reference query in DuckDB and return its result."""
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/documents.parquet'"
        )
        return connection.sql(cross_check_sql(name)).to_arrow_table()


def _documents_table(rows: Sequence[tuple]) -> pa.Table:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return pa.Table.from_pylist(
        [{"doc_id": row[0], "text": row[1]} for row in rows], schema
    )
