"""Customer segmentation, retention and name deduplication.

Sales lines are first aggregated to one row per customer and day or month, so the size of each
customer's window partition is bounded by the date range, regardless of their line count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_diff,
    expr,
    lag,
    months_between,
    struct,
    trunc,
    unix_date,
    when,
)

from weftmart.functions.amounts import coalesce_zero, ratio, total
from weftmart.functions.dates import month_key
from weftmart.functions.labels import customer_tier
from weftmart.operators.components import label_components
from weftmart.operators.joins import lookup, salted_lookup
from weftmart.operators.misspellings import find_one_edit_edges
from weftmart.operators.ordering import add_running_total
from weftmart.operators.periods import build_validity_periods
from weftmart.schemas import TOTAL
from weftmart.sources.scratch import checkpoint

RFM_SCORE_LEVELS = 5


def tier_histogram(sales: DataFrame) -> DataFrame:
    """Return the customer count and total revenue per tier."""
    customers = sales.groupBy("customer_name").agg(
        total("gross_amount").alias("revenue")
    )
    return customers.groupBy(customer_tier(col("revenue")).alias("customer_tier")).agg(
        count("*").alias("customer_count"), total("revenue").alias("total_revenue")
    )


def tier_history(sales: DataFrame) -> DataFrame:
    """Build each customer's SCD Type 2 tier history from cumulative revenue by purchase date."""
    cumulative_window = Window.partitionBy("customer_name").orderBy("transaction_date")
    daily = (
        sales.groupBy("customer_name", "transaction_date")
        .agg(F.sum("gross_amount").alias("revenue"))
        .withColumn("revenue", coalesce_zero(F.sum("revenue").over(cumulative_window)))
        .withColumn("customer_tier", customer_tier(col("revenue")))
    )
    return build_validity_periods(
        daily, "customer_name", "transaction_date", "customer_tier"
    ).select(
        "customer_name",
        "valid_from",
        "valid_to",
        "customer_tier",
        col("revenue").alias("revenue_at_start"),
        col("valid_to").isNull().alias("is_current"),
    )


def rfm_measures(sales: DataFrame) -> DataFrame:
    """Compute each customer's recency, frequency and monetary value as of the latest sale date."""
    customers = checkpoint(
        sales.groupBy("customer_name").agg(
            F.max("transaction_date").alias("last_day"),
            count_distinct("transaction_date").alias("total_active_days"),
            total("gross_amount").alias("revenue"),
        )
    )
    recency = date_diff(customers.agg(F.max("last_day")).scalar(), "last_day")
    return customers.select(
        "customer_name",
        recency.alias("days_since_last_purchase"),
        "total_active_days",
        "revenue",
    )


def rfm_scores(sales: DataFrame) -> DataFrame:
    """Score each of ``rfm_measures`` from 1 to 5 by the share of customers ranked strictly lower.

    Scores are computed per distinct value, so tied customers always get the same score.
    """
    customers = rfm_measures(sales)
    rank_exprs = {
        "recency_score": -col("days_since_last_purchase").cast(TOTAL),
        "frequency_score": col("total_active_days").cast(TOTAL),
        "monetary_score": col("revenue"),
    }
    unpivoted = customers.withColumns(rank_exprs).unpivot(
        [], list(rank_exprs), "measure", "merit"
    )
    counts = checkpoint(unpivoted.groupBy("measure", "merit").count())
    customer_count = customers.agg(count("*")).scalar()
    scores = checkpoint(
        add_running_total(counts, "count", "merit", "no_better", by=["measure"])
        .withColumn("everyone", customer_count)
        .withColumn(
            "score",
            expr(f"int(1 + {RFM_SCORE_LEVELS} * (no_better - count) DIV everyone)"),
        )
    )
    scored = customers
    for name, rank_expr in rank_exprs.items():
        score_lookup = scores.filter(col("measure") == name).select(
            "merit", col("score").alias(name)
        )
        rows, sample_source = (
            df.withColumn("merit", rank_expr) for df in (scored, customers)
        )
        scored = salted_lookup(
            rows, score_lookup, ["merit"], "customer_name", sample_source
        )
    return scored.drop("merit")


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute retention and revenue by first-purchase month and months since that purchase."""
    cohort = F.min("month").over(Window.partitionBy("customer_name"))
    return (
        _monthly_customer_revenue(sales)
        .withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), total("revenue").alias("revenue"))
        # All members are active in their first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max("active_customers").over(Window.partitionBy("cohort"))
        )
        .select(
            month_key("cohort").alias("cohort_month"),
            months_between("month", "cohort").cast("int").alias("months_since"),
            "cohort_size",
            "active_customers",
            ratio("100 * active_customers", "cohort_size", "decimal(5,2)").alias(
                "retention_pct"
            ),
            "revenue",
        )
    )


def revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down monthly revenue changes by new, returning, continuing and lapsed customers."""
    customer_window = Window.partitionBy("customer_name").orderBy("month")
    lag_cols = {
        f"last_{name}": lag(name).over(customer_window) for name in ("month", "revenue")
    }
    # One row per pair of purchase month and previous purchase month.
    transitions = (
        _monthly_customer_revenue(sales)
        .withColumns(lag_cols)
        .groupBy("month", "last_month")
        .agg(
            total("revenue").alias("revenue"),
            total("last_revenue").alias("last_revenue"),
        )
    )
    prior_months_window = Window.orderBy(unix_date("month")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    last_month = col("last_month")
    previous_month = col("previous_month")

    def sum_if(name: str, condition: Column) -> Column:
        return total(when(condition, col(name)))

    monthly = (
        transitions.withColumn(
            "previous_month", F.max("month").over(prior_months_window)
        )
        .groupBy("month")
        .agg(
            total("revenue").alias("revenue"),
            sum_if("revenue", last_month.isNull()).alias("new_revenue"),
            sum_if("revenue", last_month < previous_month).alias("returned_revenue"),
            sum_if("revenue", last_month == previous_month).alias("continued_to"),
            sum_if("last_revenue", last_month == previous_month).alias(
                "continued_from"
            ),
        )
    )
    previous_revenue = coalesce_zero(lag("revenue").over(Window.orderBy("month")))
    return monthly.select(
        month_key("month").alias("month_key"),
        "revenue",
        "new_revenue",
        "returned_revenue",
        (col("continued_to") - col("continued_from"))
        .cast(TOTAL)
        .alias("continuing_change"),
        (previous_revenue - col("continued_from")).cast(TOTAL).alias("lapsed_revenue"),
    )


def name_clusters(sales: DataFrame) -> DataFrame:
    """Cluster customer names transitively by single edits; the most frequent name is canonical."""
    names = checkpoint(
        sales.groupBy("customer_name").agg(
            count("*").alias("lines"), F.sum("gross_amount").alias("revenue")
        )
    )
    edges = find_one_edit_edges(names.select("customer_name"))
    members = label_components(names, "customer_name", edges, "cluster")
    most_frequent_name = F.min(struct(-col("lines"), "customer_name"))["customer_name"]
    clusters = members.groupBy("cluster").agg(
        most_frequent_name.alias("canonical_name"),
        count("*").alias("cluster_size"),
        total("revenue").alias("cluster_revenue"),
    )
    return lookup(
        members.select("customer_name", "cluster"), clusters, ["cluster"]
    ).drop("cluster")


def _monthly_customer_revenue(sales: DataFrame) -> DataFrame:
    month = trunc("transaction_date", "month").alias("month")
    return sales.groupBy("customer_name", month).agg(
        total("gross_amount").alias("revenue")
    )
