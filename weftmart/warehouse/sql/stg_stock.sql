SELECT t.id AS raw_id,
       t.transaction_date, strftime(t.transaction_date, '%Y-%m') AS month_key, t.month_year,
       upper(trim(COLUMNS(['customer_name', 'style', 'sku']), ' ')),
       t.quantity, t.unit_price, t.gross_amount, t.stock AS stock_level, t.loaded_at
FROM stock_inventory t
WHERE t.transaction_date IS NOT NULL AND t.customer_name IS NOT NULL
