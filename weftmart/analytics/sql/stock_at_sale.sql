-- uses: stg_sales, daily_stock_levels
SELECT raw_id, s.sku, transaction_date, quantity, recorded_on AS stock_date, stock_level,
       quantity > stock_level AS oversold
FROM stg_sales s
ASOF LEFT JOIN daily_stock_levels l ON l.sku = s.sku AND transaction_date >= recorded_on
