"""Load typed sales deliveries into the raw sales table: append by date or upsert by business key."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_diff,
    greatest,
    lit,
    struct,
    when,
)

from weftmart.functions.amounts import coalesce_zero
from weftmart.functions.dates import date_literal, utc_now
from weftmart.operators.joins import lookup, salted_lookup
from weftmart.operators.ordering import add_row_numbers
from weftmart.operators.periods import collect_distinct_months, is_in_days
from weftmart.operators.sieve import BloomFilter
from weftmart.operators.versions import keep_last
from weftmart.plans.loading import add_load_metadata, is_after_watermark
from weftmart.schemas import LINE_AMOUNTS, SALES_KEY, SALES_VALUES, TOTAL
from weftmart.sources.monthly_tables import read_marks
from weftmart.sources.scratch import checkpoint, materialize, temporary_storage
from weftmart.warehouse.models import RAW_SALES
from weftmart.warehouse.store import Warehouse

_UPDATABLE_COLUMNS = tuple(name for name in SALES_VALUES if name not in SALES_KEY)

_RECEIPT_COLUMNS = {
    "delivered_on": "date",
    "high_water_mark": "date",
    "offered_rows": "bigint",
    "loaded_rows": "bigint",
    "first_id": "bigint",
    "last_id": "bigint",
    "loaded_revenue": TOTAL,
}


@temporary_storage()
def catch_up(
    warehouse: Warehouse, pending: DataFrame, through: date | None = None
) -> None:
    """Load pending deliveries up to and including ``through``, as if processed day by day.

    Each delivery appends only rows dated after its watermark. That is the running maximum of
    previously loaded transaction dates, so a backlog of any length is one job. Receipts are
    committed together with the rows; after an interruption, deliveries without one remain pending.
    """
    backlog_df = pending.join(
        read_delivery_receipts(warehouse), "delivered_on", "left_anti"
    )
    if through:
        backlog_df = backlog_df.filter(col("delivered_on") <= date_literal(through))
    watermarks = warehouse.stored(RAW_SALES).marks()
    preceding_window = Window.orderBy("delivered_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    watermark = greatest(
        date_literal(watermarks.last_date), F.max("newest").over(preceding_window)
    )
    deliveries_df = materialize(
        backlog_df.groupBy("delivered_on")
        .agg(
            count("*").alias("offered_rows"), F.max("transaction_date").alias("newest")
        )
        .select("delivered_on", watermark.alias("high_water_mark"), "offered_rows")
    )
    if deliveries_df.isEmpty():
        return

    incremental_df = pending.join(deliveries_df, "delivered_on").filter(
        is_after_watermark(col("high_water_mark"))
    )
    loaded_df = add_load_metadata(
        incremental_df, ["delivered_on", "pending_id"], watermarks.last_id
    )
    load_stats_df = loaded_df.groupBy("delivered_on").agg(
        count("*").alias("loaded_rows"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.sum("gross_amount").alias("loaded_revenue"),
    )
    receipts_df = (
        deliveries_df.join(load_stats_df, "delivered_on", "left")
        .fillna(0, ["loaded_rows"])
        .withColumn("loaded_revenue", coalesce_zero("loaded_revenue"))
    )
    warehouse.append(RAW_SALES, loaded_df, receipt=receipts_df)


def read_delivery_receipts(warehouse: Warehouse) -> DataFrame:
    """Return the watermark and load statistics of each delivery processed by ``catch_up``.

    Receipts persist across merges and quarantines. Only a full load clears them.
    """
    return warehouse.stored(RAW_SALES).receipts(_RECEIPT_COLUMNS)


def late_rows(existing_df: DataFrame, pending: DataFrame) -> DataFrame:
    """Return and classify the late-arriving rows that the watermark filter would skip.

    A row is ``missing`` if its key isn't stored, ``resent`` if the key is stored with the same
    amounts, and ``changed`` otherwise.
    """
    watermark = date_literal(read_marks(existing_df).last_date)
    late_df = pending.filter(col("transaction_date") <= watermark)
    # Deliveries are small relative to the history, so filter the history before aggregating it.
    late_keys_df = materialize(late_df.select(*SALES_KEY).distinct())
    same_days_df = existing_df.filter(is_in_days(late_keys_df, "transaction_date"))
    versions_df = checkpoint(
        lookup(same_days_df, late_keys_df, SALES_KEY, "left_semi")
        .groupBy(*SALES_KEY, *LINE_AMOUNTS)
        .agg(count("*").alias("equal_rows"))
    )
    key_counts_df = versions_df.groupBy(*SALES_KEY).agg(
        F.sum("equal_rows").alias("stored_rows")
    )
    finding = (
        when(col("equal_rows").isNotNull(), "resent")
        .when(col("stored_rows").isNotNull(), "changed")
        .otherwise("missing")
    )
    return lookup(
        lookup(late_df, key_counts_df, SALES_KEY),
        versions_df,
        [*SALES_KEY, *LINE_AMOUNTS],
    ).select(
        "pending_id",
        "transaction_date",
        date_diff(watermark, "transaction_date").alias("days_behind"),
        finding.alias("finding"),
        coalesce("stored_rows", lit(0)).alias("stored_rows"),
        "gross_amount",
    )


@temporary_storage()
def merge_sales(warehouse: Warehouse, pending: DataFrame) -> DataFrame:
    """Rewrite the affected months of the raw sales table with the result of ``upsert_rows``.

    Returns the new table with an ``action`` per row: ``inserted``, ``updated`` or ``unchanged``.
    """
    table = warehouse.stored(RAW_SALES)
    months = collect_distinct_months(pending)
    last_id = table.marks().last_id
    loaded_at = utc_now()
    merged_df = upsert_rows(table.in_months(months), pending, last_id, loaded_at)
    warehouse.rewrite_months(RAW_SALES, merged_df, months)
    action = (
        when(col("id") > last_id, "inserted")
        .when(col("loaded_at") == loaded_at, "updated")
        .otherwise("unchanged")
    )
    return warehouse.read(RAW_SALES).withColumn("action", action)


def upsert_rows(
    existing_df: DataFrame, pending: DataFrame, last_id: int, loaded_at: Column
) -> DataFrame:
    """Return ``existing_df`` after upserting the latest pending row for each business key.

    Every existing row with a matching key is updated. Unmatched keys are inserted with ids after
    ``last_id``. Only changed and inserted rows get the new ``loaded_at`` timestamp.
    """
    latest_df = materialize(keep_last(pending, SALES_KEY, ["pending_id"]))
    # The date is part of the key, so rows on other dates can skip the join and its shuffle.
    is_affected_date = is_in_days(latest_df, "transaction_date")
    bloom_filter = BloomFilter(latest_df.select(*SALES_KEY))
    filtered_df, _ = bloom_filter.split(existing_df.filter(is_affected_date))
    candidates_df = materialize(filtered_df, compact=True)
    unaffected_df = bloom_filter.marked(existing_df, "passes").filter(
        ~(is_affected_date & col("passes"))
    )

    updates_df = latest_df.select(*SALES_KEY, struct(*_UPDATABLE_COLUMNS).alias("new"))
    has_changed = col("new") != struct(*_UPDATABLE_COLUMNS)
    new_values = {
        **{name: col(f"new.{name}") for name in _UPDATABLE_COLUMNS},
        "loaded_at": loaded_at,
    }
    updated_df = salted_lookup(candidates_df, updates_df, SALES_KEY, "id").withColumns(
        {
            name: when(has_changed, value).otherwise(col(name))
            for name, value in new_values.items()
        }
    )

    unmatched_df = lookup(
        latest_df, candidates_df.select(*SALES_KEY).distinct(), SALES_KEY, "left_anti"
    )
    inserted_df = add_row_numbers(
        unmatched_df, ["pending_id"], "id", last_id
    ).withColumn("loaded_at", loaded_at)
    merged_df = updated_df.select(*existing_df.columns).union(
        inserted_df.select(*existing_df.columns)
    )
    return unaffected_df.select(*existing_df.columns).union(merged_df)
