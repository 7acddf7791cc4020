-- uses: stg_sales
SELECT rank() OVER (ORDER BY style NULLS LAST, sku, size NULLS LAST) AS product_key,
       sku, style, size, count(*) AS times_sold,
       sum(quantity)::DECIMAL(22, 2) AS total_units_sold,
       sum(gross_amount)::DECIMAL(22, 2) AS total_revenue,
       ((sum(unit_price) * 1000)::BIGINT // count(unit_price) * 0.001)::DECIMAL(12, 2)
           AS avg_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
       min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
FROM stg_sales
GROUP BY sku, style, size
HAVING sku IS NOT NULL
