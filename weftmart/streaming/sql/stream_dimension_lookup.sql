-- uses: dim_date, dim_customer, dim_product
SELECT DISTINCT ON (pending_id) pending_id, date_key, customer_key, customer_tier, product_key,
       stock_status, gross_amount
FROM pending_sales line
LEFT JOIN dim_date ON full_date = transaction_date
LEFT JOIN dim_customer c ON c.customer_name = upper(trim(line.customer_name, ' '))
LEFT JOIN dim_product p
    ON p.sku = upper(trim(line.sku, ' '))
    AND p.size = ifnull(upper(trim(line.size, ' ')), 'UNKNOWN')
WHERE quantity > 0
ORDER BY product_key
