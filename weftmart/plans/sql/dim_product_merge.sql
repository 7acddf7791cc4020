-- uses: sold_products, stg_stock, newer_pending_lines
WITH rebuilt AS (
    SELECT sku, style, size, count(*) AS times_sold,
           sum(quantity)::DECIMAL(22, 2) AS total_units_sold,
           sum(gross_amount)::DECIMAL(22, 2) AS total_revenue,
           ((sum(unit_price) * 1000)::BIGINT // count(unit_price) * 0.001)::DECIMAL(12, 2)
               AS avg_unit_price,
           min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price,
           min(transaction_date) AS first_sale_date, max(transaction_date) AS last_sale_date
    FROM (FROM stg_sales UNION ALL BY NAME FROM newer_pending_lines)
    WHERE sku IS NOT NULL
    GROUP BY sku, style, size
), levels AS (
    SELECT sku, sum(stock_level)::BIGINT AS total, count(stock_level) AS records,
           max(stock_level) AS highest
    FROM stg_stock
    GROUP BY sku
)
SELECT ifnull(old.product_key, count(old.product_key) OVER () + row_number() OVER (
           PARTITION BY old.product_key ORDER BY p.style NULLS LAST, p.sku, p.size NULLS LAST
       )) AS product_key,
       p.* REPLACE (ifnull(p.size, 'UNKNOWN') AS size),
       ifnull(total, 0) AS total_stock,
       (total_stock * 1000 // greatest(records, 1) * 0.001)::DECIMAL(12, 2) AS avg_stock_level,
       ifnull(highest, 0) AS max_stock_level,
       if(total_stock >= 5, 'In Stock', if(total_stock = 0, 'Out of Stock', 'Low Stock'))
           AS stock_status
FROM rebuilt p
LEFT JOIN sold_products old
    ON old.sku = p.sku AND old.style IS NOT DISTINCT FROM p.style
    AND old.size IS NOT DISTINCT FROM p.size
LEFT JOIN levels ON levels.sku = p.sku
