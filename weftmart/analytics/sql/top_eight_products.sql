-- uses: dim_product
SELECT row_number() OVER (ORDER BY total_revenue DESC, product_key)::INT AS place,
       sku, style, size, total_units_sold, total_revenue, avg_unit_price, total_stock, stock_status
FROM dim_product
WHERE total_revenue IS NOT NULL
QUALIFY place <= 8
