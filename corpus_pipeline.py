"""Turn raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages
except the last preserve the input columns. Deduplication treats null and empty texts as equal and
keeps one such row; repeated rows are also reduced to one. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weftmart.llm.exact_dedup import drop_exact_duplicates
from weftmart.llm.near_dedup import drop_near_duplicates
from weftmart.llm.queries import build_packing_plan, read_documents, toxicity_model
from weftmart.llm.secret_scan import MASK, mask_secrets
from weftmart.llm.toxicity import drop_toxic
from weftmart.session import get_or_create_session
from weftmart.sources.scratch import materialized


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the document with the largest ID."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and update ``n_chars`` for the masked texts. No documents are dropped."""
    masked_df = mask_secrets(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(col("text").contains(MASK), length).otherwise(col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = materialized(stage)(spark, docs, sf_dir)
    _, last_stage = STAGES[-1]
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="holds documents.parquet and labels.parquet")
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_or_create_session(), arguments.data_dir).write.parquet(arguments.output_dir)
