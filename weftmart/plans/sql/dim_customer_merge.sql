-- uses: dim_customer, newer_pending_lines
WITH rebuilt AS (
    SELECT customer_name,
           min(transaction_date) AS first_purchase_date,
           max(transaction_date) AS last_purchase_date,
           count(DISTINCT transaction_date) AS total_active_days, count(*) AS total_line_items,
           sum(quantity)::DECIMAL(22, 2) AS total_units_purchased,
           sum(gross_amount)::DECIMAL(22, 2) AS total_revenue,
           ((total_revenue * 1000)::BIGINT // count(gross_amount) * 0.001)::DECIMAL(12, 2)
               AS avg_order_line_value,
           (max(max(transaction_date)) OVER () - last_purchase_date)::INT
               AS days_since_last_purchase,
           ['Bronze', 'Silver', 'Gold', 'Platinum'][
               1 + len([t FOR t IN [10000, 50000, 100000] IF sum(gross_amount) >= t])]
               AS customer_tier
    FROM (FROM stg_sales UNION ALL BY NAME FROM newer_pending_lines)
    GROUP BY customer_name
)
SELECT ifnull(old.customer_key,
              count(old.customer_key) OVER ()
              + row_number() OVER (PARTITION BY old.customer_key ORDER BY customer_name))
           AS customer_key,
       rebuilt.*, old.customer_tier AS previous_tier
FROM rebuilt LEFT JOIN dim_customer old USING (customer_name)
