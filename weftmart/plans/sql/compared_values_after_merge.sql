-- uses: merged_sales as sales_transactions, compared_values
FROM compared_values
