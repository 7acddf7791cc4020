-- uses: stg_sales, stg_stock
SELECT s.raw_id AS sales_id, k.raw_id AS stock_id, transaction_date, sku, s.quantity, stock_level,
       s.quantity > stock_level AS oversold
FROM stg_sales s JOIN stg_stock k USING (transaction_date, customer_name, sku)
