-- uses: fact_sales
SELECT f.*, raw_id, c.customer_name, c.total_revenue AS customer_revenue, customer_tier,
       if(p.sku IS NOT NULL, [p.style, p.sku, p.size], NULL) AS product,
       p.total_revenue AS product_revenue
FROM fact_sales f
JOIN stg_sales USING (transaction_id)
JOIN dim_customer c USING (customer_key)
LEFT JOIN sold_products p USING (product_key)
