-- uses: typed_rows
SELECT row_index, transaction_date, month_year, customer_name, style, sku, size,
       quantity, unit_price, gross_amount
FROM typed_rows
WHERE section = 'sales'
