"""FIFO matching of returned units to their original sales.

For each customer and SKU, the ordered sales form consecutive intervals of cumulative quantity.
Each return consumes the next interval, capped at the quantity sold by the return date. Intervals
are derived from running totals, so no single task has to iterate over a customer's full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, least, lit, when

from weftmart.functions.amounts import ratio
from weftmart.operators.joins import salted_lookup
from weftmart.operators.ordering import add_row_numbers, add_running_total
from weftmart.schemas import AMOUNT, QUANTITY
from weftmart.sources.scratch import materialize
from weftmart.warehouse.staging import VALID_STOCK, standardise_columns_sql

_PURCHASE_KEY = ["customer_name", "sku"]
_ROWS_PER_BUCKET = 100_000


def match_returns(raw: DataFrame) -> DataFrame:
    """Allocate returned ``units`` to sales: one row per match, plus one per unmatched remainder.

    A return is a raw row with a negative quantity. Returns are applied in date and id order, and
    match only sales of the same customer and SKU dated on or before the return.
    """
    lines = _sequence_sales_and_returns(raw)
    sales = lines.filter("NOT is_return")
    returns = materialize(_with_return_intervals(lines))
    allocations = _match_intervals_to_sales(returns.filter("start < end"), sales)
    sales_lookup = sales.selectExpr(
        "place AS sale_place",
        "id AS sales_id",
        "day AS sale_date",
        "gross_amount",
        "cents AS sold_cents",
        "through AS sold_through",
    )
    overlap = least("end", "sold_through") - expr(
        "greatest(start, sold_through - sold_cents)"
    )
    matched = (
        salted_lookup(allocations, sales_lookup, ["sale_place"], "id")
        .withColumn("cents", overlap)
        .withColumn(
            "reversed_revenue", ratio("gross_amount * cents", "sold_cents", AMOUNT)
        )
    )
    part_counts = allocations.groupBy("id").agg(F.max("part_no").alias("parts"))
    remainder = {
        "cents": expr("cents - (end - start)"),
        "part_no": expr("nvl(parts, 0) + 1"),
    }
    unmatched = (
        returns.join(part_counts, "id", "left")
        .withColumns(remainder)
        .filter("cents > 0")
    )
    return matched.unionByName(unmatched, allowMissingColumns=True).selectExpr(
        "id AS return_id",
        "part_no",
        "day AS return_date",
        *_PURCHASE_KEY,
        f"CAST(cents * 0.01 AS {QUANTITY}) AS units",
        "sales_id",
        "sale_date",
        "reversed_revenue",
    )


def _sequence_sales_and_returns(raw: DataFrame) -> DataFrame:
    """Add row numbers and running totals to returns and their candidate sales.

    ``cents`` is the quantity in hundredths and ``place`` is the row number, with sales first.
    ``through`` is the running quantity per customer and SKU, separately for sales and returns.
    """
    lines = raw.filter(f"{VALID_STOCK} AND quantity != 0").selectExpr(
        "id",
        "transaction_date AS day",
        *standardise_columns_sql(*_PURCHASE_KEY),
        "quantity < 0 AS is_return",
        "bigint(abs(quantity) * 100) AS cents",
        "gross_amount",
    )
    returns = lines.filter("is_return")
    return_keys = materialize(returns.select(*_PURCHASE_KEY).dropna().distinct())
    sales = salted_lookup(
        lines.filter("NOT is_return"), return_keys, _PURCHASE_KEY, "id", how="inner"
    )
    group_cols = ["is_return", *_PURCHASE_KEY]
    numbered = add_row_numbers(
        sales.unionByName(returns), [*group_cols, "day", "id"], "place"
    )
    return materialize(
        add_running_total(
            numbered, "cents", "place", "through", group_cols, _ROWS_PER_BUCKET
        )
    )


def _with_return_intervals(lines: DataFrame) -> DataFrame:
    """Compute the ``start`` and ``end`` of the cumulative quantity interval each return reverses.

    Any quantity returned in excess of sales to date stays unmatched and offsets all later returns.
    """
    daily_window = Window.partitionBy(*_PURCHASE_KEY).orderBy("day")
    cumulative_sold, cumulative_returned = (
        F.max(
            F.max(when(col("is_return") == is_return, col("through")).otherwise(0))
        ).over(daily_window)
        for is_return in (False, True)
    )
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    excess_returned = greatest(
        F.max(expr("asked - sold")).over(prior_days_window), lit(0)
    )
    daily = (
        lines.groupBy(*_PURCHASE_KEY, "day")
        .agg(cumulative_sold.alias("sold"), cumulative_returned.alias("asked"))
        .withColumn("lost", excess_returned)
    )
    return salted_lookup(
        lines.filter("is_return"), daily, [*_PURCHASE_KEY, "day"], "id"
    ).selectExpr(
        "id",
        "day",
        *_PURCHASE_KEY,
        "cents",
        "least(through - lost - cents, sold) AS start",
        "least(through - lost, sold) AS end",
    )


def _match_intervals_to_sales(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Explode each return into one row per overlapping sale, with ``sale_place`` and ``part_no``.

    Both endpoints of each return interval are sorted together with the sales' end offsets. An
    endpoint belongs to the first sale that follows it in that order.
    """
    endpoints = returns.selectExpr(
        *_PURCHASE_KEY, "explode(array(start + 1, end)) AS piece", "0", "id"
    )
    boundaries = sales.selectExpr(
        *_PURCHASE_KEY, "through AS piece", "1 AS is_sale", "id"
    ).union(endpoints)
    numbered = add_row_numbers(boundaries, boundaries.columns, "mark")
    with_counts = add_running_total(
        numbered, "is_sale", "mark", "sales_before", band_width=_ROWS_PER_BUCKET
    )
    ranges = with_counts.filter("is_sale = 0").groupBy("id")
    ranges = ranges.agg(
        F.min("sales_before").alias("low"), F.max("sales_before").alias("high")
    )
    return materialize(
        returns.join(ranges, "id")
        .withColumn("part_no", explode(expr("sequence(1L, high - low + 1)")))
        .withColumn("sale_place", col("low") + col("part_no"))
    )
