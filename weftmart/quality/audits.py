"""Audits that identify data quality issues and explain discrepancies between warehouse layers."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_diff,
    date_format,
    explode,
    expr,
    get,
    min_by,
    shiftright,
    size,
    sort_array,
    to_date,
    trim,
    trunc,
    upper,
    weekday,
    when,
)

from weftmart.functions.amounts import (
    breaks_amount_rule,
    list_amount,
    coalesce_zero,
    ratio,
    total,
)
from weftmart.functions.dates import in_calendar, month_key
from weftmart.functions.labels import size_label
from weftmart.functions.text import coalesce_empty
from weftmart.operators.periods import date_series
from weftmart.schemas import LINE_AMOUNTS, SALES_KEY, TOTAL
from weftmart.sources.scratch import checkpoint

BASELINE_WEEKS = 5
ANOMALY_FACTOR = 2

_MONTH_LABEL_PATTERN = r"\A(JAN|FEB|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9]{2}\z"


def find_amount_mismatches(facts: DataFrame) -> DataFrame:
    """Return fact rows that violate the amount rule, along with the expected amount."""
    return facts.filter(breaks_amount_rule()).select(
        "sale_id",
        "transaction_id",
        *LINE_AMOUNTS,
        list_amount().alias("undiscounted_amount"),
    )


def find_stock_orphans(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Return customers, SKUs and dates in stock records that the sales-derived dimensions lack."""
    reference_cols = {"customer": col("customer_name"), "sku": col("sku")}
    out_of_range_date = when(
        ~in_calendar("transaction_date"), col("transaction_date").cast("string")
    )
    join_keys = ["reference", "orphan_value"]

    def unpivot_references(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return (
            df.withColumns(columns)
            .unpivot("raw_id", list(columns), *join_keys)
            .dropna()
        )

    return (
        unpivot_references(stock, {**reference_cols, "date": out_of_range_date})
        .groupBy(*join_keys)
        .agg(count("*").alias("stock_rows"), F.min("raw_id").alias("first_raw_id"))
        .join(
            unpivot_references(sales, reference_cols).select(*join_keys).distinct(),
            join_keys,
            "left_anti",
        )
    )


def find_duplicate_keys(sales: DataFrame) -> DataFrame:
    """Return duplicate business keys in staged sales, with the revenue beyond their first line."""
    versions = sales.groupBy(*SALES_KEY, *LINE_AMOUNTS).agg(
        count("*").alias("copies"), F.min("raw_id").alias("raw_id")
    )
    revenue = total(col("copies") * col("gross_amount"))
    first_amount = coalesce_zero(min_by("gross_amount", "raw_id"))
    return (
        versions.groupBy(*SALES_KEY)
        .agg(
            F.min("raw_id").alias("first_raw_id"),
            F.sum("copies").alias("line_count"),
            count("*").alias("amount_versions"),
            (revenue - first_amount).cast(TOTAL).alias("excess_revenue"),
        )
        .filter("line_count > 1")
        .select(
            "first_raw_id",
            *SALES_KEY,
            "line_count",
            "amount_versions",
            "excess_revenue",
        )
    )


def measure_join_fanout(sales: DataFrame) -> DataFrame:
    """Return SKU/size pairs that match multiple products, with the extra fact rows and revenue."""
    products = (
        sales.filter(col("sku").isNotNull())
        .groupBy("sku", "style", "size")
        .agg(count("*").alias("lines"), F.sum("gross_amount").alias("revenue"))
    )
    extra_matches = count("*") - 1
    return (
        products.groupBy("sku", size_label().alias("size"))
        .agg(
            count("*").alias("product_count"),
            F.sum("lines").alias("line_count"),
            (F.sum("lines") * extra_matches).alias("extra_rows"),
            (total("revenue") * extra_matches).cast(TOTAL).alias("extra_revenue"),
        )
        .filter("product_count > 1")
    )


def audit_month_labels(sales: DataFrame) -> DataFrame:
    """Count lines per sale month with a correct, wrong, missing or free-text source month label.

    The label is not validated in the fact table, so reports that group by it misallocate
    mislabelled lines.
    """
    label = upper(trim("month_year"))
    finding = (
        when(coalesce_empty(label) == "", "missing")
        .when(label == upper(date_format("month", "MMM-yy")), "agrees")
        .when(label.rlike(_MONTH_LABEL_PATTERN), "other_month")
        .otherwise("free_text")
    )
    return (
        sales.groupBy(trunc("transaction_date", "month").alias("month"), "month_year")
        .agg(count("*").alias("lines"), F.sum("gross_amount").alias("revenue"))
        .groupBy(month_key("month").alias("month_key"), finding.alias("finding"))
        .agg(F.sum("lines").alias("line_count"), total("revenue").alias("revenue"))
    )


def measure_load_lags(raw: DataFrame) -> DataFrame:
    """Return the distribution of load lag in days, with the cumulative percentage of rows loaded.

    This shows how long to expect late-arriving rows for a transaction date. The number of distinct
    lags is bounded by the calendar.
    """
    lag = date_diff(to_date("loaded_at"), "transaction_date").alias("lag_days")
    cumulative_window = Window.orderBy("lag_days")
    total_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count_sum = F.sum("row_count")
    return (
        raw.groupBy(lag)
        .agg(count("*").alias("row_count"), total("gross_amount").alias("revenue"))
        .dropna(subset="lag_days")
        .withColumns(
            {
                "arrived": row_count_sum.over(cumulative_window),
                "all_rows": row_count_sum.over(total_window),
            }
        )
        .withColumn("arrived_pct", ratio("100 * arrived", "all_rows", "decimal(5,2)"))
        .drop("arrived", "all_rows")
    )


def find_volume_anomalies(raw: DataFrame) -> DataFrame:
    """Return days whose row count is more than twice or less than half the baseline.

    These can indicate a duplicate or missing delivery. The baseline is the lower median for the
    same weekday over up to five preceding weeks, which is robust to a single outlier. Only the
    first week of history has no baseline. There is no minimum volume; filter on ``usual_rows`` to
    exclude low-volume periods.
    """
    date_col = "transaction_date"
    daily_counts = checkpoint(
        raw.dropna(subset=date_col).groupBy(date_col).agg(count("*").alias("row_count"))
    )
    date_spine = daily_counts.select(
        explode(date_series(F.min(date_col), F.max(date_col))).alias(date_col)
    )
    weekday_window = Window.partitionBy(weekday(date_col)).orderBy(date_col)
    prior_counts = (
        F.lag("row_count", offset + 1).over(weekday_window)
        for offset in range(BASELINE_WEEKS)
    )
    sorted_counts = sort_array(array_compact(array(*prior_counts)))
    row_count = col("row_count")
    baseline = col("usual_rows")
    finding = (
        when((row_count == 0) & (baseline > 0), "missing")
        .when(row_count * ANOMALY_FACTOR < baseline, "low")
        .when(row_count > baseline * ANOMALY_FACTOR, "high")
    )
    return (
        date_spine.join(daily_counts, date_col, "left")
        .fillna(0)
        .withColumn(
            "usual_rows", get(sorted_counts, shiftright(size(sorted_counts) - 1, 1))
        )
        .withColumn("finding", finding)
        .filter(col("finding").isNotNull())
    )


def reconcile_layers(
    raw: DataFrame, staged: DataFrame, facts: DataFrame, monthly: DataFrame
) -> DataFrame:
    """Reconcile monthly row counts and revenue across layers, aggregating each independently."""

    def aggregate_by_month(df: DataFrame, date_col: str, layer: str) -> DataFrame:
        monthly_totals = df.groupBy(trunc(date_col, "month").alias("month_key")).agg(
            count("*").alias(f"{layer}_rows"),
            F.sum("gross_amount").alias(f"{layer}_revenue"),
        )
        return monthly_totals.withColumn("month_key", month_key("month_key"))

    layers = [
        aggregate_by_month(raw, "transaction_date", "raw"),
        aggregate_by_month(staged, "transaction_date", "staged"),
        aggregate_by_month(facts, "sale_date", "fact"),
        monthly.selectExpr(
            "year_month AS month_key", "total_revenue AS reported_revenue"
        ),
    ]
    combined = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)
    aggregations = (
        total(name).cast(dtype).alias(name) for name, dtype in combined.dtypes[1:]
    )
    is_balanced = expr(
        "staged_rows = fact_rows AND staged_revenue = fact_revenue"
        " AND fact_revenue = reported_revenue"
    )
    return (
        combined.groupBy("month_key")
        .agg(*aggregations)
        .withColumn("balanced", is_balanced)
    )
