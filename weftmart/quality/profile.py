"""Exact column profiles, to see which checks would pass before declaring them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, trim, when

from weftmart.schemas import create_small_dataframe


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute null, distinct and top-value counts, plus blank count and max length for strings.

    The table is scanned once, and values are partially aggregated before the shuffle.
    """
    value, frequency = col("value"), col("count")
    count_exprs = {
        "row_count": F.sum(frequency),
        "null_count": F.sum(when(value.isNull(), frequency)),
        "distinct_count": count(value),
        "top_value_count": F.max(when(value.isNotNull(), frequency)),
        "blank_count": F.sum(when(trim(value) == "", frequency)),
    }
    column_stats = (
        df.select(*(col(name).cast("string") for name in df.columns))
        .unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max(length(value)).alias("max_length"),
        )
    )
    # Start from the schema so that an empty table still produces one row per column.
    column_metadata = create_small_dataframe(
        df.sparkSession,
        [(table_name, name, dtype == "string") for name, dtype in df.dtypes],
        {"table_name": "string", "column_name": "string", "is_text": "boolean"},
    )
    string_metrics = ("blank_count", "max_length")
    return (
        column_metadata.join(column_stats, "column_name", "left")
        .fillna(0, list(count_exprs))
        .withColumns({name: when(col("is_text"), col(name)) for name in string_metrics})
        .select("table_name", "column_name", *count_exprs, "max_length")
    )
