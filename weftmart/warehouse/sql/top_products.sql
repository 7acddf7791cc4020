-- uses: dim_product
SELECT product_key, sku, style, size, times_sold, total_units_sold, total_revenue, avg_unit_price,
       total_stock, stock_status,
       dense_rank() OVER (ORDER BY total_revenue DESC NULLS FIRST) AS revenue_rank,
       dense_rank() OVER (ORDER BY total_units_sold DESC NULLS FIRST) AS units_rank
FROM dim_product
