-- uses: judged_rows
SELECT r.row_index,
       CASE WHEN NOT r.has_date_text THEN 'missing_date'
            WHEN r.transaction_date IS NULL THEN 'bad_date'
            WHEN r.customer_name IS NULL THEN 'missing_customer'
            WHEN [r.quantity, r.unit_price, r.gross_amount]
                 IS NOT DISTINCT FROM [k.quantity, k.unit_price, k.gross_amount] THEN 'duplicate'
            ELSE 'conflict' END AS reason,
       r.kept_row_index, given.date_text, given.customer_text
FROM judged_rows r
JOIN sales_extract given ON given.row_index = r.row_index
LEFT JOIN judged_rows k ON k.section = 'sales' AND k.row_index = r.kept_row_index
WHERE r.section = 'sales' AND r.row_index IS DISTINCT FROM r.kept_row_index
