SELECT *
FROM main.sales_transactions
WHERE NOT ifnull(
    quantity > 0 AND transaction_date IS NOT NULL AND customer_name IS NOT NULL
    AND (gross_amount IS NULL OR year(transaction_date) NOT BETWEEN 2010 AND 2030
         OR list_min([unit_price, gross_amount]) <= 0
         OR 2 * gross_amount > 3 * quantity::DECIMAL(20, 2) * unit_price), false)
