"""Validate and deduplicate extracted rows, and report on the rejected ones.

A row is kept if it has a date and a customer and is the first with its business key.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    length,
    lit,
    map_from_arrays,
    struct,
    substring,
    try_divide,
    when,
)

from weftmart import schemas
from weftmart.functions.amounts import AMOUNT_TOLERANCE, is_amount_mismatch
from weftmart.functions.text import hash_key, is_blank
from weftmart.ingest.fields import NUMBER_SOURCES, type_sales, type_stock
from weftmart.operators.joins import salted_lookup
from weftmart.operators.versions import keep_first
from weftmart.sources.scratch import materialize

log = logging.getLogger(__name__)

HASH_KEY_DIGITS = 16

# Maximum length of each string column, in characters, expected by consumers of the raw tables.
MAX_TEXT_LENGTHS = {
    "month_year": 20,
    "customer_name": 200,
    "style": 50,
    "sku": 100,
    "size": 20,
}


@dataclass(frozen=True)
class Section:
    """Parser, schema and business key for one report section."""

    name: str
    add_types: Callable[[DataFrame], DataFrame]
    values: schemas.Columns
    key: Sequence[str]
    number_sources: Mapping[str, str]


SALES = Section(
    "sales", type_sales, schemas.SALES_VALUES, schemas.SALES_KEY, NUMBER_SOURCES
)
STOCK = Section(
    "stock",
    type_stock,
    schemas.STOCK_VALUES,
    schemas.STOCK_KEY,
    {**NUMBER_SOURCES, "stock": "stock_text"},
)
SECTIONS = (SALES, STOCK)


@dataclass(frozen=True)
class CleaningResult:
    """A section's cleaned rows and its metrics row (see ``compute_cleaning_metrics``)."""

    rows: DataFrame
    counts: Row


def clean_rows(
    extract: DataFrame,
    section: Section,
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Parse, validate and deduplicate rows, keeping the first per key according to ``order_by``.

    Deduplication is scoped to the ``partition_by`` columns, or is global if none are given.
    """
    columns = [*partition_by, *order_by, *section.values]
    valid_df = section.add_types(extract).filter(has_required_fields()).select(*columns)
    return keep_first(valid_df, [*partition_by, *section.key], order_by).select(
        *columns
    )


def compute_cleaning_metrics(
    extract: DataFrame, section: Section, order_by: Sequence[str]
) -> DataFrame:
    """Return a single row of cleaning metrics for the section."""
    return _aggregate_metrics(
        _deduplicate_with_counts(extract, section, order_by), section
    )


def clean_and_report(
    extract: DataFrame, section: Section, order_by: Sequence[str]
) -> CleaningResult:
    """Clean the rows and log the metrics in a single pass over the extract."""
    deduplicated_df = materialize(_deduplicate_with_counts(extract, section, order_by))
    metrics = _aggregate_metrics(deduplicated_df, section).first()
    _log_metrics(metrics, section)
    return CleaningResult(
        deduplicated_df.filter(has_required_fields()).select(
            *order_by, *section.values
        ),
        metrics,
    )


def has_required_fields() -> Column:
    """Flag typed rows with a non-null date and customer name. An empty name is valid."""
    return col("transaction_date").isNotNull() & col("customer_name").isNotNull()


def transaction_id() -> Column:
    """Return a short hash key for a cleaned sales row that is stable across deliveries."""
    digest = hash_key(*schemas.SALES_KEY, "quantity", "unit_price")
    return substring(digest, 1, HASH_KEY_DIGITS)


def get_rejected_rows(extract: DataFrame, section: Section) -> DataFrame:
    """Return the raw rows that cleaning rejects, with ``reason`` and ``kept_row_index``.

    A repeated key is a ``duplicate`` if its amounts match the kept row, otherwise a ``conflict``.
    """
    typed_df = section.add_types(extract).withColumn(
        "amounts", struct(*section.number_sources)
    )
    typed_df = materialize(typed_df.select(*extract.columns, *section.key, "amounts"))
    valid_df = typed_df.filter(has_required_fields()).select(
        *section.key,
        col("row_index").alias("kept_row_index"),
        col("amounts").alias("kept_amounts"),
    )
    reason = (
        when(is_blank("date_text"), "missing_date")
        .when(col("transaction_date").isNull(), "bad_date")
        .when(col("customer_name").isNull(), "missing_customer")
        .when(col("amounts") == col("kept_amounts"), "duplicate")
        .otherwise("conflict")
    )
    deduplicated_df = keep_first(valid_df, section.key, ["kept_row_index"])
    return (
        salted_lookup(typed_df, deduplicated_df, section.key, "row_index")
        .filter(~col("row_index").eqNullSafe(col("kept_row_index")))
        .select(*extract.columns, reason.alias("reason"), "kept_row_index")
    )


def report_contributions(extract: DataFrame, section: Section) -> DataFrame:
    """Count each report's rows by outcome when all reports are cleaned as one batch.

    A row is ``repeated`` if its key appears earlier in the same report, otherwise ``resent`` if it
    appears in an earlier report. Only ``new`` rows are loaded.
    """
    row_count = col("count")
    key_counts_df = materialize(
        section.add_types(extract).groupBy("report_id", *section.key).count()
    )
    first_seen_df = (
        key_counts_df.filter(has_required_fields())
        .groupBy(*section.key)
        .agg(F.min("report_id").alias("first"))
    )
    new_counts_df = first_seen_df.groupBy("first").count().toDF("report_id", "new_rows")
    return (
        key_counts_df.groupBy("report_id")
        .agg(
            F.sum(row_count).alias("extracted_rows"),
            F.sum(when(~has_required_fields(), row_count)).alias("unusable_rows"),
            F.sum(when(has_required_fields(), row_count - 1)).alias("repeated_rows"),
            count_if(has_required_fields()).alias("usable_keys"),
        )
        .join(new_counts_df, "report_id", "left")
        .fillna(0)
        .withColumn("resent_rows", col("usable_keys") - col("new_rows"))
        .drop("usable_keys")
    )


def find_length_violations(
    cleaned_df: DataFrame, id_columns: Sequence[str]
) -> DataFrame:
    """Return one row per string that exceeds its column's maximum length, in code points."""
    lengths = [
        struct(
            lit(name).alias("column_name"),
            length(name).alias("text_length"),
            lit(limit).alias("max_length"),
        )
        for name, limit in MAX_TEXT_LENGTHS.items()
        if name in cleaned_df.columns
    ]
    return cleaned_df.select(*id_columns, inline(array(*lengths))).filter(
        "text_length > max_length"
    )


def _deduplicate_with_counts(
    extract: DataFrame, section: Section, order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key, valid or not, with counts over all rows for that key.

    Counts are stored in columns because accumulators double-count when a stage is retried.
    """
    flags = {
        "input_rows": lit(True),
        "unparsed_dates": col("transaction_date").isNull() & ~is_blank("date_text"),
        "missing_skus": is_blank("sku_text"),
        **{
            f"unparsed_{name}": col(name).isNull() & col(source_column).isNotNull()
            for name, source_column in section.number_sources.items()
        },
    }
    flagged_df = (
        section.add_types(extract)
        .withColumns(flags)
        .select(*order_by, *section.values, *flags)
    )
    return keep_first(
        flagged_df, section.key, order_by, **{name: count_if(name) for name in flags}
    )


def _aggregate_metrics(deduplicated_df: DataFrame, section: Section) -> DataFrame:
    def sum_or_zero(column: Column | str) -> Column:
        return coalesce(F.sum(column), lit(0))

    unparsed_columns = [f"unparsed_{name}" for name in section.number_sources]
    count_columns = ["input_rows", "unparsed_dates", "missing_skus", *unparsed_columns]
    mismatch_pct = try_divide(
        col("amount_mismatches").cast("decimal(18,0)") * 100, "clean_rows"
    )
    return deduplicated_df.agg(
        *(sum_or_zero(name).alias(name) for name in count_columns),
        sum_or_zero(when(~has_required_fields(), col("input_rows"))).alias(
            "dropped_rows"
        ),
        count_if(has_required_fields()).alias("clean_rows"),
        count_if(has_required_fields() & is_amount_mismatch()).alias(
            "amount_mismatches"
        ),
    ).select(
        lit(section.name).alias("section"),
        "input_rows",
        "unparsed_dates",
        expr(" + ".join(unparsed_columns)).alias("unparsed_numbers"),
        "missing_skus",
        "dropped_rows",
        expr("input_rows - dropped_rows - clean_rows").alias("duplicate_rows"),
        "clean_rows",
        "amount_mismatches",
        mismatch_pct.cast("decimal(4,1)").alias("mismatch_pct"),
        map_from_arrays(
            lit(list(section.number_sources)), array(*unparsed_columns)
        ).alias("unparsed_by_column"),
    )


def _log_metrics(metrics: Row, section: Section) -> None:
    log.info(
        "%(section)s: kept %(clean_rows)d of %(input_rows)d rows; %(dropped_rows)d lacked a date "
        "or customer, %(duplicate_rows)d were repeats, %(missing_skus)d came without a SKU",
        metrics.asDict(),
    )
    if metrics.unparsed_dates:
        log.warning(
            "%s: %d dates could not be read", section.name, metrics.unparsed_dates
        )
    for name, unparsed_count in metrics.unparsed_by_column.items():
        if unparsed_count:
            expected_type = (
                "whole numbers" if section.values[name] == "int" else "numbers"
            )
            log.warning(
                "%s: %d values of %s are not %s",
                section.name,
                unparsed_count,
                name,
                expected_type,
            )
    if metrics.amount_mismatches:
        log.warning(
            "%s: %d kept rows (%s%%) are billed more than %s off quantity times price",
            section.name,
            metrics.amount_mismatches,
            metrics.mismatch_pct,
            AMOUNT_TOLERANCE,
        )
