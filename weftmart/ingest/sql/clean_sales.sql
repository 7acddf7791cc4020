-- uses: judged_rows
SELECT row_index,
       left(md5(concat(transaction_date, '|', customer_name, '|', sku, '|', size, '|',
                       quantity, '|', unit_price)), 16) AS transaction_id,
       transaction_date, month_year, customer_name, style, sku, size,
       quantity, unit_price, gross_amount
FROM judged_rows
WHERE section = 'sales' AND row_index = kept_row_index
