-- uses: daily_stock_levels
WITH month_ends AS (
    SELECT sku, last_day(unnest(generate_series(
               date_trunc('month', min(recorded_on)),
               (SELECT max(recorded_on) FROM daily_stock_levels), INTERVAL 1 MONTH))) AS month_end
    FROM daily_stock_levels
    GROUP BY sku
)
SELECT m.sku, strftime(month_end, '%Y-%m') AS month_key, stock_level, recorded_on,
       if(stock_level >= 5, 'In Stock', if(stock_level = 0, 'Out of Stock', 'Low Stock'))
           AS stock_status
FROM month_ends m ASOF JOIN daily_stock_levels l ON l.sku = m.sku AND month_end >= recorded_on
