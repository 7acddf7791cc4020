SELECT *, count(*) OVER same_key AS version_count
FROM pending_sales
WINDOW same_key AS (PARTITION BY transaction_date, customer_name, sku, size)
QUALIFY pending_id = max(pending_id) OVER same_key
