-- uses: stg_sales
WITH spent AS (
    SELECT customer_name, month_key, ifnull(sum(gross_amount), 0) AS amount,
           dense_rank() OVER (ORDER BY month_key) AS month_no,
           month_key = min(month_key) OVER (PARTITION BY customer_name) AS is_new
    FROM stg_sales
    GROUP BY customer_name, month_key
)
SELECT max(cur.month_key) AS month_key,
       sum(cur.amount)::DECIMAL(22, 2) AS revenue,
       sum(if(cur.is_new, cur.amount, 0))::DECIMAL(22, 2) AS new_revenue,
       sum(if(NOT cur.is_new AND prev.amount IS NULL, cur.amount, 0))::DECIMAL(22, 2)
           AS returned_revenue,
       ifnull(sum(cur.amount - prev.amount), 0)::DECIMAL(22, 2) AS continuing_change,
       sum(if(cur.amount IS NULL, prev.amount, 0))::DECIMAL(22, 2) AS lapsed_revenue
FROM spent cur
FULL JOIN spent prev ON prev.customer_name = cur.customer_name AND prev.month_no + 1 = cur.month_no
GROUP BY ifnull(cur.month_no, prev.month_no + 1)
HAVING count(cur.amount) > 0
