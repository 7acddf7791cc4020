-- uses: dim_customer
SELECT customer_key, customer_name, customer_tier, total_revenue, total_units_purchased,
       total_line_items, total_active_days, first_purchase_date, last_purchase_date,
       days_since_last_purchase, avg_order_line_value,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS customer_revenue_rank
FROM dim_customer
