-- uses: fact_sales, dim_customer_merge
WITH products AS (
    SELECT product_key, sku, size FROM sold_products
    UNION ALL
    SELECT (SELECT count(*) FROM sold_products)
           + row_number() OVER (ORDER BY style NULLS LAST, sku, size NULLS LAST), sku, size
    FROM (SELECT sku, style, size FROM newer_pending_lines WHERE sku IS NOT NULL
          EXCEPT
          SELECT sku, style, size FROM sold_products)
)
SELECT (SELECT count(*) FROM fact_sales) + row_number() OVER (
           ORDER BY transaction_date, customer_name, line.sku NULLS LAST, line.size NULLS LAST,
                    pending_id, product_key
       ) AS sale_id,
       pending_id,
       (SELECT date_key FROM dim_date WHERE full_date = transaction_date) AS date_key,
       customer_key, product_key, quantity, gross_amount,
       (quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(22, 2) AS expected_amount,
       (gross_amount - quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(22, 2) AS discount_amount,
       transaction_date AS sale_date
FROM newer_pending_lines line
JOIN dim_customer_merge USING (customer_name)
LEFT JOIN products
    ON products.sku = line.sku AND ifnull(products.size, 'UNKNOWN') = ifnull(line.size, 'UNKNOWN')
