-- uses: fact_sales
WITH months AS (
    SELECT year(sale_date)::INT AS year, month(sale_date)::INT AS month_num,
           strftime(sale_date, '%Y-%m') AS year_month, monthname(sale_date) AS month_name,
           count(*) AS total_transactions, count(DISTINCT customer_key) AS active_customers,
           sum(quantity)::DECIMAL(22, 2) AS total_units_sold,
           sum(gross_amount)::DECIMAL(22, 2) AS total_revenue,
           ((sum(gross_amount) * 1000)::BIGINT // count(gross_amount) * 0.001)::DECIMAL(12, 2)
               AS avg_transaction_value
    FROM fact_sales
    WHERE date_key IS NOT NULL
    GROUP BY ALL
)
SELECT m.*, earlier.total_revenue AS prev_month_revenue,
       (((m.total_revenue - prev_month_revenue) * 10000000)::BIGINT
        // nullif((prev_month_revenue * 100)::BIGINT, 0) * 0.001)::DECIMAL(22, 2) AS mom_growth_pct
FROM months m ASOF LEFT JOIN months earlier ON m.year_month > earlier.year_month
