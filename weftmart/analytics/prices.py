"""SKU price history, price change effects and price outlier detection."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    date_diff,
    lag,
    last,
    least,
    lit,
    struct,
    when,
)

from weftmart.functions.amounts import ratio, total
from weftmart.operators.joins import salted_lookup
from weftmart.operators.ordering import compute_lower_median
from weftmart.operators.periods import build_validity_periods
from weftmart.sources.scratch import materialize

OUTLIER_FACTOR = 3
MIN_LINES_FOR_MEDIAN = 5
EFFECT_WINDOW_DAYS = 28


def priced_lines(sales: DataFrame, product_col: str = "sku") -> DataFrame:
    """Filter to lines with a non-null ``product_col`` and a positive unit price."""
    return sales.filter(col(product_col).isNotNull() & (col("unit_price") > 0))


def price_history(sales: DataFrame) -> DataFrame:
    """Build validity periods from each SKU's daily modal price, taking the lowest on ties."""
    modal_price = F.min(struct(-col("count"), "unit_price"))["unit_price"]
    daily = (
        priced_lines(sales)
        .groupBy("sku", "transaction_date", "unit_price")
        .count()
        .groupBy("sku", "transaction_date")
        .agg(modal_price.alias("unit_price"))
    )
    return build_validity_periods(
        daily, "sku", "transaction_date", "unit_price"
    ).select(
        "sku",
        "valid_from",
        "valid_to",
        "unit_price",
        col("previous_state").alias("previous_price"),
        col("recorded_days").alias("sale_days"),
    )


def price_change_effects(
    sales: DataFrame, window_days: int = EFFECT_WINDOW_DAYS
) -> DataFrame:
    """Compare a SKU's daily units before and after each change in ``price_history``.

    Each comparison window covers up to ``window_days`` calendar days, clipped to the price's
    validity period and the sales history. A period's first day always has a sale, so it is
    excluded from both sides. All windows operate on one row per SKU and day.
    """
    daily = sales.groupBy("sku", col("transaction_date").alias("day"))
    daily = daily.agg(total("quantity").alias("units"))
    period_starts = price_history(sales).select(
        "sku", "valid_from", struct("*").alias("period")
    )
    daily_window = Window.partitionBy("sku").orderBy("day")
    days_elapsed = date_diff("day", "valid_from")
    days_left = date_diff("valid_to", "day")
    end_of_history = sales.agg(date_add(F.max("transaction_date"), 1)).scalar()
    eligible_days = date_diff(coalesce("valid_to", end_of_history), "valid_from") - 1
    periods = (
        daily.join(
            period_starts.withColumnRenamed("valid_from", "day"), ["sku", "day"], "left"
        )
        .withColumn("period", last("period", ignorenulls=True).over(daily_window))
        .select("period.*", "day", "units")
        .dropna(subset="sku")
        .groupBy("sku", "valid_from", "valid_to", "previous_price", "unit_price")
        .agg(
            total(when(days_elapsed.between(1, window_days), col("units"))).alias(
                "units_after"
            ),
            total(
                when((days_elapsed > 0) & (days_left <= window_days), col("units"))
            ).alias("closing_units"),
        )
        .withColumn("days_after", least(eligible_days, lit(window_days)))
    )
    period_window = Window.partitionBy("sku").orderBy("valid_from")
    lag_cols = {
        "days_before": lag("days_after").over(period_window),
        "units_before": lag("closing_units").over(period_window),
    }
    change_numerator = "100 * (units_after * days_before - units_before * days_after)"
    return (
        periods.withColumns(lag_cols)
        .dropna(subset="previous_price")
        .select(
            "sku",
            col("valid_from").alias("change_date"),
            *("previous_price", "unit_price", "days_before", "days_after"),
            *(
                "units_before",
                "units_after",
                _daily_units("before"),
                _daily_units("after"),
            ),
            ratio(change_numerator, "units_before * days_after").alias("change_pct"),
        )
    )


def price_outliers(sales: DataFrame) -> DataFrame:
    """Find lines priced at over three times, or under a third of, their SKU's exact median."""
    lines = priced_lines(sales).select("raw_id", "sku", "unit_price")
    medians = compute_lower_median(lines, "sku", "unit_price", "median_price")
    baselines = materialize(
        medians.filter(col("rows") >= MIN_LINES_FOR_MEDIAN).drop("rows")
    )
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * OUTLIER_FACTOR, "high").when(
        price * OUTLIER_FACTOR < median, "low"
    )
    with_median = salted_lookup(lines, baselines, ["sku"], "raw_id")
    return with_median.withColumn("direction", direction).dropna()


def _daily_units(suffix: str) -> Column:
    """Compute units per day to four decimal places by rescaling a two-decimal rate per 100 days."""
    per_day = ratio(f"100 * units_{suffix}", f"days_{suffix}") / 100
    return per_day.cast("decimal(24,4)").alias(f"daily_units_{suffix}")
