-- uses: etl_full_load
WITH marks (target, last_date, last_id) AS (
    SELECT 'sales_transactions', max(transaction_date), ifnull(max(id), 0) FROM sales_transactions
    UNION ALL
    SELECT 'stock_inventory', max(transaction_date), ifnull(max(id), 0) FROM stock_inventory
)
SELECT cleaned.* REPLACE (last_id + row_number() OVER (PARTITION BY target ORDER BY id) AS id)
FROM etl_full_load cleaned JOIN marks USING (target)
WHERE ifnull(transaction_date > last_date, true)
