-- uses: numbered_sales_section as sales_extract, numbered_stock_section as stock_extract
-- uses: judged_rows
SELECT if(section = 'sales', 'sales_transactions', 'stock_inventory') AS target,
       row_number() OVER (PARTITION BY section ORDER BY row_index) AS id,
       transaction_date, month_year, customer_name, style, sku, size,
       quantity, unit_price, gross_amount, stock
FROM judged_rows
WHERE row_index = kept_row_index
