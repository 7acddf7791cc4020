-- uses: dim_customer
SELECT cohort_month, date_diff('month', first_purchase_date, transaction_date)::INT AS months_since,
       cohort_size, count(DISTINCT customer_name) AS active_customers,
       (active_customers * 100000 // cohort_size * 0.001)::DECIMAL(5, 2) AS retention_pct,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, strftime(first_purchase_date, '%Y-%m') AS cohort_month,
             count(*) OVER (PARTITION BY cohort_month) AS cohort_size
      FROM dim_customer)
JOIN stg_sales USING (customer_name)
GROUP BY 1, 2, 3
