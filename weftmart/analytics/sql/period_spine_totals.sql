-- uses: stg_sales
WITH history AS (
    SELECT unnest(generate_series(min(transaction_date), max(transaction_date), INTERVAL 1 DAY))
               ::DATE AS transaction_date
    FROM stg_sales
)
SELECT grain, date_trunc(grain, transaction_date)::DATE AS period_start,
       count(raw_id) AS line_count, count(DISTINCT customer_name) AS active_customers,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT transaction_date, unnest(['week', 'month', 'quarter']) AS grain FROM history)
LEFT JOIN stg_sales USING (transaction_date)
GROUP BY 1, 2
