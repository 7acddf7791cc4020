SELECT t.id AS raw_id,
       md5(concat(t.id, '|', t.transaction_date, '|', t.customer_name, '|', t.sku))
           AS transaction_id,
       t.transaction_date, strftime(t.transaction_date, '%Y-%m') AS month_key, t.month_year,
       upper(trim(COLUMNS(['customer_name', 'style', 'sku', 'size']), ' ')),
       t.quantity, t.unit_price, t.gross_amount, t.loaded_at
FROM sales_transactions t
WHERE t.quantity > 0 AND t.transaction_date IS NOT NULL AND t.customer_name IS NOT NULL
