SELECT pending_id, transaction_date,
       upper(trim(COLUMNS(['customer_name', 'style', 'sku', 'size']), ' ')),
       quantity, unit_price, gross_amount
FROM pending_sales
WHERE quantity > 0
  AND ifnull(transaction_date > (SELECT max(transaction_date) FROM sales_transactions), true)
