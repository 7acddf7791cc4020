"""The five reporting views over the star schema, written in Spark SQL for catalog registration.

Their unpartitioned window functions run over one row per month, day, size or value bucket, never
over individual customers, products or sales lines.
"""

from datetime import date

from weftmart.functions.amounts import mean_sql, ratio_sql
from weftmart.functions.dates import (
    MOVING_AVERAGE_DAYS,
    TREND_END,
    TREND_START,
    date_key_sql,
)
from weftmart.functions.labels import UNKNOWN_SIZE
from weftmart.operators.ordering import build_dense_rank_sql
from weftmart.schemas import TOTAL

# Growth is measured against the most recent prior month with sales.
MONTHLY_REVENUE_VIEW = f"""
    WITH months AS (
        SELECT trunc(sale_date, 'month') AS first_day,
               count(*) AS total_transactions,
               count(DISTINCT customer_key) AS active_customers,
               CAST(sum(quantity) AS {TOTAL}) AS total_units_sold,
               sum(gross_amount) AS total_revenue,
               {mean_sql("gross_amount")} AS avg_transaction_value
        FROM {{facts}}
        WHERE date_key IS NOT NULL
        GROUP BY first_day
    )
    SELECT year(first_day) AS year,
           month(first_day) AS month_num,
           date_format(first_day, 'yyyy-MM') AS year_month,
           date_format(first_day, 'MMMM') AS month_name,
           * EXCEPT (first_day),
           {ratio_sql("100 * (total_revenue - prev_month_revenue)", "prev_month_revenue")}
               AS mom_growth_pct
    FROM (SELECT *, lag(total_revenue) OVER (ORDER BY first_day) AS prev_month_revenue FROM months)
    ORDER BY year, month_num
"""

# Both measures are ranked in one pass. Joining on a struct prevents predicate pushdown on the
# measure column, so both joins can reuse that pass.
TOP_PRODUCTS_VIEW = f"""
    WITH sold AS (
        SELECT product_key, sku, style, size, times_sold, total_units_sold, total_revenue,
               avg_unit_price, total_stock, stock_status
        FROM {{products}}
        WHERE times_sold > 0
    ), measures AS (
        SELECT stack(2, 'revenue', total_revenue, 'units', total_units_sold) AS (measure, amount)
        FROM sold
    ), ranks AS (
        SELECT struct(measure, amount) AS ranked, standing
        FROM ({build_dense_rank_sql("measures", "amount", "standing", by=["measure"])})
    )
    SELECT sold.*, by_revenue.standing AS revenue_rank, by_units.standing AS units_rank
    FROM sold
    LEFT JOIN ranks AS by_revenue
        ON by_revenue.ranked = struct('revenue' AS measure, total_revenue AS amount)
    LEFT JOIN ranks AS by_units
        ON by_units.ranked = struct('units' AS measure, total_units_sold AS amount)
    ORDER BY revenue_rank, product_key
"""

CUSTOMER_SEGMENTS_VIEW = f"""
    WITH buyers AS (
        SELECT customer_key, customer_name, customer_tier, total_revenue, total_units_purchased,
               total_line_items, total_active_days, first_purchase_date, last_purchase_date,
               days_since_last_purchase, avg_order_line_value
        FROM {{customers}}
    )
    SELECT buyers.*, customer_revenue_rank
    FROM buyers
    LEFT JOIN ({build_dense_rank_sql("buyers", "total_revenue", "customer_revenue_rank")}) AS ranks
        ON buyers.total_revenue <=> ranks.total_revenue
    ORDER BY customer_revenue_rank, customer_key
"""

SIZE_DISTRIBUTION_VIEW = f"""
    WITH sizes AS (
        SELECT nvl(size, '{UNKNOWN_SIZE}') AS size,
               count(*) AS transaction_count,
               CAST(sum(quantity) AS {TOTAL}) AS total_units_sold,
               sum(gross_amount) AS total_revenue,
               {mean_sql("unit_price")} AS avg_unit_price,
               sum(sum(gross_amount)) OVER () AS all_revenue,
               sum(sum(quantity)) OVER () AS all_units
        FROM {{facts}}
        GROUP BY 1
    )
    SELECT * EXCEPT (all_revenue, all_units),
           {ratio_sql("100 * total_revenue", "all_revenue")} AS pct_of_revenue,
           {ratio_sql("100 * total_units_sold", "all_units")} AS pct_of_units
    FROM sizes
    ORDER BY total_revenue DESC, size
"""


def daily_sales_trend_view(
    start_date: date = TREND_START, end_date: date = TREND_END
) -> str:
    """Return SQL for zero-filled daily sales and a moving average over an inclusive date range."""
    if end_date < start_date:
        raise ValueError(
            f"the trend ends on {end_date}, before it begins on {start_date}"
        )
    return f"""
        WITH sold AS (
            SELECT sale_date, count(*) AS lines, sum(quantity) AS units, sum(gross_amount) AS billed
            FROM {{facts}}
            WHERE sale_date BETWEEN DATE '{start_date}' AND DATE '{end_date}'
            GROUP BY sale_date
        ), filled AS (
            SELECT *, sum(nvl(billed, 0)) OVER recent AS recent_revenue,
                   count(*) OVER recent AS recent_days
            FROM explode(sequence(DATE '{start_date}', DATE '{end_date}')) AS days (sale_date)
            LEFT JOIN sold USING (sale_date)
            WINDOW recent AS (ORDER BY sale_date ROWS {MOVING_AVERAGE_DAYS - 1} PRECEDING)
        )
        SELECT sale_date,
               {date_key_sql("sale_date")} AS date_key,
               date_format(sale_date, 'EEEE') AS day_name,
               weekday(sale_date) >= 5 AS is_weekend,
               nvl(lines, 0) AS daily_transactions,
               CAST(nvl(units, 0) AS {TOTAL}) AS daily_units,
               nvl(billed, 0) AS daily_revenue,
               {ratio_sql("recent_revenue", "recent_days")} AS moving_avg_7d_revenue
        FROM filled
        ORDER BY sale_date
    """
