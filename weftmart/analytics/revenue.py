"""Revenue aggregations by time period and dashboard dimension."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    trunc,
    when,
)

from weftmart.functions.amounts import (
    AMOUNT_TOLERANCE,
    amount_difference,
    list_amount,
    mean,
    total,
)
from weftmart.functions.dates import CALENDAR_END, CALENDAR_START
from weftmart.functions.labels import customer_tier, size_label
from weftmart.operators.joins import lookup
from weftmart.operators.periods import date_series, date_spine
from weftmart.schemas import TOTAL
from weftmart.sources.scratch import checkpoint
from weftmart.warehouse.dimensions import add_calendar_attributes

GRAINS = ("week", "month", "quarter")
SUBTOTAL = "all"


def summary_kpis(facts: DataFrame) -> DataFrame:
    """Return one row with revenue, units, mean line value, and line, SKU and customer counts."""
    return facts.agg(
        F.sum("gross_amount").alias("total_revenue"),
        count("*").alias("line_items"),
        F.sum("quantity").cast(TOTAL).alias("units_sold"),
        count_distinct("sku").alias("unique_skus"),
        mean("gross_amount").alias("avg_order_value"),
        count_distinct("customer_key").alias("active_customers"),
    )


def sales_calendar(
    sales: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Return the calendar dimension with daily sales totals, zero-filling days without sales."""
    daily = (
        sales.filter(col("transaction_date").between(start, end))
        .groupBy(col("transaction_date").alias("full_date"))
        .agg(
            count("*").alias("line_count"),
            total("quantity").alias("units"),
            total("gross_amount").alias("revenue"),
        )
    )
    spine = date_spine(sales.sparkSession, start, end)
    return add_calendar_attributes(spine.join(daily, "full_date", "left").fillna(0))


def period_totals(sales: DataFrame) -> DataFrame:
    """Aggregate lines, customers and revenue by week, month and quarter, zero-filling gaps."""
    grain = col("grain")
    period_cols = ["grain", "period_start"]
    totals = checkpoint(
        sales.withColumns({name: trunc("transaction_date", name) for name in GRAINS})
        .unpivot(["customer_name", "gross_amount"], list(GRAINS), *period_cols)
        .groupBy(*period_cols)
        .agg(
            count("*").alias("line_count"),
            count_distinct("customer_name").alias("active_customers"),
            total("gross_amount").alias("revenue"),
        )
    )
    start = F.min("period_start")
    end = F.max("period_start")
    series = coalesce(
        *(when(grain == name, date_series(start, end, name)) for name in GRAINS)
    )
    spine = totals.groupBy(grain).agg(explode(series).alias("period_start"))
    return spine.join(totals, period_cols, "left").fillna(0)


def sales_cube(sales: DataFrame) -> DataFrame:
    """Aggregate sales by month, customer tier and size, with all subtotals labelled ``SUBTOTAL``.

    Each customer has one tier, so distinct customer counts are additive across tiers. Rolling up
    tiers last halves the rows shuffled for the distinct count.
    """
    aggregates = sales.groupBy(
        "customer_name", "month_key", size_label().alias("size")
    ).agg(
        count("*").alias("line_count"),
        F.sum("quantity").alias("units"),
        F.sum("gross_amount").alias("revenue"),
    )

    def roll_up(
        df: DataFrame, dimensions: list[str], customer_count: Column
    ) -> DataFrame:
        for dimension in dimensions:
            df = df.withColumn(dimension, explode(array(dimension, lit(SUBTOTAL))))
        return df.groupBy("month_key", "customer_tier", "size").agg(
            F.sum("line_count").alias("line_count"),
            customer_count.alias("active_customers"),
            total("units").alias("units"),
            total("revenue").alias("revenue"),
        )

    per_tier = roll_up(
        _with_tier(aggregates), ["month_key", "size"], count_distinct("customer_name")
    )
    return roll_up(per_tier, ["customer_tier"], F.sum("active_customers"))


def discounts_by_tier(sales: DataFrame) -> DataFrame:
    """Count and sum rebates and surcharges relative to list amounts, by month and tier."""
    diff = amount_difference()
    rebate = when(diff < -AMOUNT_TOLERANCE, diff)
    surcharge = when(diff > AMOUNT_TOLERANCE, diff)
    count_exprs = {
        "line_count": diff,
        "rebate_lines": rebate,
        "surcharge_lines": surcharge,
    }
    sum_exprs = {
        "expected_revenue": when(diff.isNotNull(), list_amount()),
        "rebate_total": rebate,
        "surcharge_total": surcharge,
    }
    aggregates = sales.groupBy("customer_name", "month_key").agg(
        F.sum("gross_amount").alias("revenue"),
        *(count(value).alias(name) for name, value in count_exprs.items()),
        *(F.sum(value).alias(name) for name, value in sum_exprs.items()),
    )
    return (
        _with_tier(aggregates)
        .filter("line_count > 0")
        .groupBy("month_key", "customer_tier")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            *(total(name).alias(name) for name in sum_exprs),
        )
    )


def _with_tier(aggregates: DataFrame) -> DataFrame:
    """Add the customer tier to ``aggregates``, which must cover all of each customer's ``revenue``.

    Joining after aggregation limits skew, as a high-volume customer contributes far fewer rows.
    """
    aggregates = checkpoint(aggregates)
    tier = customer_tier(F.sum("revenue")).alias("customer_tier")
    return lookup(
        aggregates, aggregates.groupBy("customer_name").agg(tier), ["customer_name"]
    )
