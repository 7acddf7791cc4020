-- uses: sold_products, stg_stock
SELECT p.* REPLACE (coalesce(p.size, 'UNKNOWN') AS size), levels.*,
       if(total_stock >= 5, 'In Stock', if(total_stock = 0, 'Out of Stock', 'Low Stock'))
           AS stock_status
FROM sold_products p, LATERAL (
    SELECT coalesce(sum(stock_level), 0)::BIGINT AS total_stock,
           (total_stock * 1000 // greatest(count(stock_level), 1) * 0.001)::DECIMAL(12, 2)
               AS avg_stock_level,
           coalesce(max(stock_level), 0) AS max_stock_level
    FROM stg_stock k
    WHERE k.sku = p.sku
) levels
