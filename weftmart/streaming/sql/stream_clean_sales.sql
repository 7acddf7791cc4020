-- uses: clean_sales
SELECT * EXCLUDE (transaction_id) FROM clean_sales
