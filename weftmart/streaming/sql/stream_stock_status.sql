-- uses: stg_stock
SELECT DISTINCT ON (sku) sku, raw_id, transaction_date AS recorded_on, stock_level,
       if(stock_level >= 5, 'In Stock', if(stock_level = 0, 'Out of Stock', 'Low Stock'))
           AS stock_status,
       count(*) OVER (PARTITION BY sku) AS record_count
FROM stg_stock
WHERE sku IS NOT NULL AND stock_level IS NOT NULL
ORDER BY recorded_on DESC, raw_id DESC
