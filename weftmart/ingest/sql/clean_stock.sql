-- uses: judged_rows
SELECT row_index, transaction_date, month_year, customer_name, style, sku,
       quantity, unit_price, gross_amount, stock
FROM judged_rows
WHERE section = 'stock' AND row_index = kept_row_index
