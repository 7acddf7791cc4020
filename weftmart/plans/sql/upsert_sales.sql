WITH newest AS (
    SELECT DISTINCT ON (transaction_date, customer_name, sku, size) *
    FROM pending_sales
    ORDER BY pending_id DESC
), matches AS (
    SELECT id, pending_id,
           (s.month_year, s.style, s.quantity, s.unit_price, s.gross_amount) IS DISTINCT FROM
           (p.month_year, p.style, p.quantity, p.unit_price, p.gross_amount) AS changed
    FROM sales_transactions s JOIN newest p
        ON s.transaction_date = p.transaction_date AND s.customer_name = p.customer_name
        AND s.sku IS NOT DISTINCT FROM p.sku AND s.size IS NOT DISTINCT FROM p.size
)
SELECT * EXCLUDE (loaded_at), 'unchanged' AS action
FROM sales_transactions ANTI JOIN matches USING (id)
UNION ALL
SELECT id, newest.* EXCLUDE (pending_id, delivered_on), if(changed, 'updated', 'unchanged')
FROM newest JOIN matches USING (pending_id)
UNION ALL
SELECT (SELECT ifnull(max(id), 0) FROM sales_transactions)
           + row_number() OVER (ORDER BY pending_id),
       * EXCLUDE (pending_id, delivered_on), 'inserted'
FROM newest ANTI JOIN matches USING (pending_id)
