-- uses: stg_stock
SELECT DISTINCT ON (sku, transaction_date) sku, transaction_date AS recorded_on, stock_level
FROM stg_stock
WHERE sku IS NOT NULL AND stock_level IS NOT NULL
ORDER BY raw_id DESC
