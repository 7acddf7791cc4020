-- uses: dim_date, dim_customer, sold_products
SELECT row_number() OVER (
           ORDER BY transaction_date, customer_name, line.sku NULLS LAST, line.size NULLS LAST,
                    raw_id, product_key
       ) AS sale_id,
       (SELECT date_key FROM dim_date WHERE full_date = transaction_date) AS date_key,
       customer_key, product_key, transaction_id, line.sku, line.size, line.style, month_year,
       quantity, unit_price, gross_amount,
       (quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(22, 2) AS expected_amount,
       (gross_amount - quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(22, 2) AS discount_amount,
       loaded_at, transaction_date AS sale_date
FROM stg_sales line
JOIN dim_customer USING (customer_name)
LEFT JOIN sold_products product
    ON product.sku = line.sku AND ifnull(product.size, 'UNKNOWN') = ifnull(line.size, 'UNKNOWN')
