-- uses: stg_sales, stg_stock
SELECT reference, orphan_value, count(*) AS stock_rows, min(raw_id) AS first_raw_id
FROM (
    SELECT 'customer', customer_name, raw_id
    FROM stg_stock ANTI JOIN stg_sales USING (customer_name)
    UNION ALL
    SELECT 'sku', sku, raw_id FROM stg_stock ANTI JOIN stg_sales USING (sku) WHERE sku IS NOT NULL
    UNION ALL
    SELECT 'date', transaction_date::VARCHAR, raw_id
    FROM stg_stock
    WHERE year(transaction_date) NOT BETWEEN 2010 AND 2030
) AS orphans (reference, orphan_value, raw_id)
GROUP BY ALL
