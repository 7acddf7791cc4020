-- uses: typed_rows
SELECT *,
       if(transaction_date IS NULL OR customer_name IS NULL, NULL,
          min(row_index) OVER (PARTITION BY section, transaction_date, customer_name, sku, size))
           AS kept_row_index
FROM typed_rows
