"""Exact detection of texts at edit distance one, without pairwise comparison."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    left,
    length,
    lit,
    sequence,
    substr,
)

from weftmart.session import get_shuffle_partitions


def find_one_edit_edges(texts: DataFrame) -> DataFrame:
    """Return edges that connect any two of the distinct texts that differ by one code point.

    Each text is exploded into one variant per position, with that code point deleted. If a variant
    is itself an input text, the two differ by an insertion. Texts with the same variant at the same
    position differ by a substitution; each is linked to the smallest text in the group, so it needs
    only one edge. Group size is bounded by the alphabet size.
    """
    text, position = col("text"), col("position")
    remainder = concat(left(text, position - 1), substr(text, position + 1))
    variants = (
        texts.toDF("text")
        .filter(text != "")
        .repartition(get_shuffle_partitions(texts.sparkSession), text)
        .withColumn("position", explode(sequence(lit(1), length(text))))
        .withColumn("remainder", remainder)
    )
    insertions = variants.join(texts.toDF("remainder"), "remainder", "left_semi")
    group_min = F.min(text).over(Window.partitionBy("remainder", "position"))
    substitutions = variants.select(text, group_min.alias("other")).filter(
        "text != other"
    )
    return substitutions.union(insertions.select(text, "remainder"))
