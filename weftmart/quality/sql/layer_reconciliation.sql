-- uses: monthly_revenue
WITH layers (layer, month, amount) AS (
    SELECT 'raw', strftime(transaction_date, '%Y-%m'), gross_amount FROM sales_transactions
    UNION ALL
    SELECT 'staged', month_key, gross_amount FROM stg_sales
    UNION ALL
    SELECT 'fact', strftime(sale_date, '%Y-%m'), gross_amount FROM fact_sales
    UNION ALL
    SELECT 'report', year_month, total_revenue FROM monthly_revenue
)
SELECT ifnull(month, 'none') AS month_key,
       count(*) FILTER (layer = 'raw') AS raw_rows,
       ifnull(sum(amount) FILTER (layer = 'raw'), 0)::DECIMAL(22, 2) AS raw_revenue,
       count(*) FILTER (layer = 'staged') AS staged_rows,
       ifnull(sum(amount) FILTER (layer = 'staged'), 0)::DECIMAL(22, 2) AS staged_revenue,
       count(*) FILTER (layer = 'fact') AS fact_rows,
       ifnull(sum(amount) FILTER (layer = 'fact'), 0)::DECIMAL(22, 2) AS fact_revenue,
       ifnull(sum(amount) FILTER (layer = 'report'), 0)::DECIMAL(22, 2) AS reported_revenue,
       staged_rows = fact_rows AND staged_revenue = fact_revenue
           AND staged_revenue = reported_revenue AS balanced
FROM layers
GROUP BY month
