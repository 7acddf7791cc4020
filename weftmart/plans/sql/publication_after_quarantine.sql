-- uses: sound_sales as sales_transactions, publication
SELECT (SELECT count(*) FROM main.sales_transactions) - (SELECT count(*) FROM sales_transactions)
           AS quarantined_rows, *
FROM publication
