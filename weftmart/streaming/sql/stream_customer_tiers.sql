-- uses: dim_customer
SELECT customer_name, first_purchase_date, last_purchase_date, total_active_days, total_line_items,
       total_revenue, customer_tier
FROM dim_customer
