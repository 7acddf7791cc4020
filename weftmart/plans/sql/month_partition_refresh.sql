-- uses: upsert_sales, stg_sales
WITH months AS (
    SELECT strftime(transaction_date, '%Y-%m') AS month_key, count(*) AS line_count,
           sum(quantity)::DECIMAL(22, 2) AS units,
           ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
    FROM upsert_sales
    WHERE quantity > 0 AND transaction_date IS NOT NULL AND customer_name IS NOT NULL
    GROUP BY 1
)
SELECT *,
       (SELECT count(*) FROM stg_sales s WHERE s.month_key = m.month_key) AS previous_line_count,
       month_key IN (SELECT strftime(transaction_date, '%Y-%m') FROM pending_sales) AS rewritten
FROM months m
