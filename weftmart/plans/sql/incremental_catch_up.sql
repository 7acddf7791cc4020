WITH RECURSIVE deliveries AS (
    SELECT delivered_on, count(*) AS offered_rows, row_number() OVER (ORDER BY delivered_on) AS turn
    FROM pending_sales
    GROUP BY delivered_on
), met (turn, mark, top_id) AS (
    SELECT 1, max(transaction_date), ifnull(max(id), 0) FROM sales_transactions
    UNION ALL
    SELECT turn + 1, greatest(mark, max(transaction_date)),
           top_id + count(*) FILTER (ifnull(transaction_date > mark, true))
    FROM met JOIN deliveries USING (turn) JOIN pending_sales USING (delivered_on)
    GROUP BY turn, mark, top_id
)
SELECT d.delivered_on, mark AS high_water_mark, offered_rows, count(pending_id) AS loaded_rows,
       if(loaded_rows > 0, top_id + 1, NULL) AS first_id,
       if(loaded_rows > 0, top_id + loaded_rows, NULL) AS last_id,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS loaded_revenue
FROM deliveries d
JOIN met USING (turn)
LEFT JOIN pending_sales p
    ON p.delivered_on = d.delivered_on AND ifnull(transaction_date > mark, true)
GROUP BY d.delivered_on, mark, offered_rows, top_id
