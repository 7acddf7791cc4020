SELECT sales_count, stock_count, sales_first_date, sales_last_date, stock_first_date,
       stock_last_date, unique_customers, unique_skus
FROM (SELECT count(*) AS sales_count, min(transaction_date) AS sales_first_date,
             max(transaction_date) AS sales_last_date,
             count(DISTINCT customer_name) AS unique_customers, count(DISTINCT sku) AS unique_skus
      FROM sales_transactions)
POSITIONAL JOIN
     (SELECT count(*) AS stock_count, min(transaction_date) AS stock_first_date,
             max(transaction_date) AS stock_last_date
      FROM stock_inventory)
