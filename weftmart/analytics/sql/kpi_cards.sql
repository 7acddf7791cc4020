-- uses: fact_sales
SELECT sum(gross_amount)::DECIMAL(22, 2) AS total_revenue, count(*) AS line_items,
       sum(quantity)::DECIMAL(22, 2) AS units_sold, count(DISTINCT sku) AS unique_skus,
       ((total_revenue * 1000)::BIGINT // count(gross_amount) * 0.001)::DECIMAL(12, 2)
           AS avg_order_value,
       count(DISTINCT customer_key) AS active_customers
FROM fact_sales
