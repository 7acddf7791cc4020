"""Product and style rankings, sales trends and market basket analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    least,
    lit,
    row_number,
    trunc,
    when,
)

from weftmart.functions.amounts import ratio, total
from weftmart.functions.dates import (
    MOVING_AVERAGE_DAYS,
    TREND_END,
    TREND_START,
    month_key,
)
from weftmart.operators.components import label_components
from weftmart.operators.cooccurrence import find_frequent_pairs
from weftmart.operators.joins import lookup
from weftmart.operators.ordering import (
    add_dense_rank,
    nulls_last,
    add_row_numbers,
    add_running_total,
)
from weftmart.operators.periods import date_series, fill_missing_days
from weftmart.schemas import TOTAL
from weftmart.session import get_shuffle_partitions
from weftmart.sources.scratch import checkpoint
from weftmart.warehouse.dimensions import (
    PRODUCT_GRAIN,
    add_product_attributes,
    product_totals,
    stock_totals,
)

# A SKU qualifies for a class if higher-ranked SKUs make up less than this percentage of revenue.
ABC_PERCENTAGES = {"A": 80, "B": 95}
LAST_CLASS = "C"

_RANKS_PER_BUCKET = 100_000


def top_products(sales: DataFrame, stock: DataFrame, places: int) -> DataFrame:
    """Return the top products by revenue, using a per-partition top-N and no surrogate keys."""
    order = [desc("total_revenue"), *nulls_last(*PRODUCT_GRAIN)]
    top_n = (
        product_totals(sales)
        .dropna(subset="total_revenue")
        .orderBy(*order)
        .limit(places)
    )
    ranked = top_n.withColumn("place", row_number().over(Window.orderBy(*order)))
    metrics = (
        "total_units_sold",
        "total_revenue",
        "avg_unit_price",
        "total_stock",
        "stock_status",
    )
    enriched = add_product_attributes(ranked, stock_totals(stock))
    return enriched.select("place", "sku", "style", "size", *metrics)


def best_styles_by_month(sales: DataFrame, ranks: int) -> DataFrame:
    """Return each month's top styles by dense revenue rank, with their previous month's rank."""
    monthly = checkpoint(
        sales.dropna(subset="style")
        .groupBy(trunc("transaction_date", "month").alias("month"), "style")
        .agg(total("gross_amount").alias("revenue"), total("quantity").alias("units"))
    )
    ranked = checkpoint(
        add_dense_rank(monthly, "revenue", "revenue_rank", by=["month"])
    )
    previous_ranks = ranked.select(
        add_months("month", 1).alias("month"),
        "style",
        col("revenue_rank").alias("previous_rank"),
    )
    return (
        ranked.filter(col("revenue_rank") <= ranks)
        .join(previous_ranks, ["month", "style"], "left")
        .withColumn("month_key", month_key("month"))
        .select(
            "month_key", "style", "revenue", "units", "revenue_rank", "previous_rank"
        )
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank SKUs with positive revenue and classify each by the revenue share of those above it."""
    skus = (
        sales.dropna(subset="sku")
        .groupBy("sku")
        .agg(total("gross_amount").alias("revenue"))
        .filter("revenue > 0")
    )
    ranked = add_row_numbers(skus, [desc("revenue"), "sku"], "place")
    grand_total = ranked.agg(total("revenue")).scalar()
    cumulative = col("cumulative_revenue").cast(TOTAL)
    preceding_total = cumulative - col("revenue")
    classes = (
        when(preceding_total * 100 < grand_total * pct, name)
        for name, pct in ABC_PERCENTAGES.items()
    )
    return add_running_total(
        ranked, "revenue", "place", "cumulative_revenue", band_width=_RANKS_PER_BUCKET
    ).withColumns(
        {
            "cumulative_revenue": cumulative,
            "abc_class": coalesce(*classes, lit(LAST_CLASS)),
        }
    )


def style_trends(
    sales: DataFrame, start: date = TREND_START, end: date = TREND_END
) -> DataFrame:
    """Compute daily sales and a moving average for each style sold from ``start`` to ``end``.

    Sales are sparse for most styles, so only days whose moving-average window includes a sale
    are computed. The remaining days are zero-filled last, after all shuffles and sorts.
    """
    day = col("transaction_date")
    sale_date = col("sale_date")
    window_end = least(date_add(day, MOVING_AVERAGE_DAYS - 1), lit(end))
    window_days_sql = (
        f"least({MOVING_AVERAGE_DAYS}, datediff(sale_date, DATE '{start}') + 1)"
    )
    sparse_trends = (
        sales.filter(col("style").isNotNull() & day.between(start, end))
        .groupBy("style", day)
        .agg(F.sum("quantity").alias("units"), F.sum("gross_amount").alias("revenue"))
        .repartition(get_shuffle_partitions(sales.sparkSession), "style")
        .withColumn("sale_date", explode(date_series(day, window_end)))
        .groupBy("style", sale_date)
        .agg(
            total(when(sale_date == day, col("units"))).alias("daily_units"),
            total(when(sale_date == day, col("revenue"))).alias("daily_revenue"),
            ratio("sum(revenue)", window_days_sql).alias("moving_avg_7d_revenue"),
        )
    )
    return fill_missing_days(sparse_trends, "style", "sale_date", start, end)


def style_pairs(sales: DataFrame, min_customers: int) -> DataFrame:
    """Find style pairs with same-day purchases by at least ``min_customers``, and their lift."""
    lines = sales.dropna(subset="style").select(
        "customer_name", "transaction_date", "style"
    )
    purchases = checkpoint(lines.toDF("buyer", "day", "item").distinct())
    customer_count = purchases.agg(count_distinct("buyer")).scalar()
    pairs = find_frequent_pairs(purchases, min_customers).toDF(
        "style_a", "style_b", "pair_customers", "customers_a", "customers_b"
    )
    support_product = col("customers_a").cast("double") * col("customers_b")
    return pairs.withColumn(
        "lift", col("pair_customers").cast("double") * customer_count / support_product
    )


def style_families(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Group styles into connected components by shared SKUs, labelled by the lowest style code."""
    lines = sales.select("style", "sku", "gross_amount")
    style_skus = checkpoint(
        lines.unionByName(stock.select("style", "sku"), allowMissingColumns=True)
        .dropna(subset="style")
        .groupBy("style", "sku")
        .agg(F.sum("gross_amount").alias("revenue"))
    )
    # Linking a SKU's styles to its lowest style code connects them with only one edge each.
    with_sku = style_skus.filter(col("sku") != "")
    min_styles = with_sku.groupBy("sku").agg(F.min("style").alias("first_style"))
    edges = lookup(with_sku, min_styles, ["sku"]).select("style", "first_style")

    styles = style_skus.groupBy("style").agg(total("revenue").alias("revenue"))
    members = label_components(styles, "style", edges, "family")
    families = members.groupBy("family").agg(
        count("*").alias("family_size"), total("revenue").alias("family_revenue")
    )
    return lookup(members.select("style", "family"), families, ["family"])
