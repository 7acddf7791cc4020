-- uses: judged_rows
SELECT *
FROM (SELECT section, row_index,
             unnest(['month_year', 'customer_name', 'style', 'sku', 'size']) AS column_name,
             length(unnest([month_year, customer_name, style, sku, size]))::INT AS text_length,
             unnest([20, 200, 50, 100, 20]) AS max_length
      FROM judged_rows
      WHERE row_index = kept_row_index)
WHERE text_length > max_length
