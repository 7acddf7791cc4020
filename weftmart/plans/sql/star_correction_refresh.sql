WITH stored AS MATERIALIZED ({described_facts}
), rebuilt AS MATERIALIZED ({described_facts_after_merge}
), customers AS (
    SELECT customer_name, ifnull(kept, (SELECT ifnull(max(customer_key), 0) FROM stored)
                                       + rank() OVER (PARTITION BY kept ORDER BY customer_key)) AS key
    FROM (SELECT DISTINCT customer_name, customer_key FROM rebuilt)
    LEFT JOIN (SELECT DISTINCT customer_name, customer_key AS kept FROM stored) USING (customer_name)
), products AS (
    SELECT product, ifnull(kept, (SELECT ifnull(max(product_key), 0) FROM stored)
                                 + rank() OVER (PARTITION BY kept ORDER BY product_key)) AS key
    FROM (SELECT DISTINCT product, product_key FROM rebuilt WHERE product IS NOT NULL)
    LEFT JOIN (SELECT DISTINCT product, product_key AS kept FROM stored) USING (product)
)
SELECT ifnull(s.sale_id, (SELECT count(*) FROM stored) + row_number() OVER (
           PARTITION BY s.sale_id
           ORDER BY r.sale_date, r.customer_name, r.sku NULLS LAST, r.size NULLS LAST, r.raw_id, p.key
       )) AS sale_id,
       r.transaction_id, r.date_key, c.key AS customer_key, p.key AS product_key, r.style,
       r.quantity, r.unit_price, r.gross_amount, r.expected_amount, r.discount_amount, r.sale_date,
       s.sale_id IS NULL AS is_new, r.customer_revenue, r.customer_tier, r.product_revenue
FROM rebuilt r
JOIN customers c ON c.customer_name = r.customer_name
LEFT JOIN products p ON p.product = r.product
LEFT JOIN stored s ON s.raw_id = r.raw_id AND s.product IS NOT DISTINCT FROM r.product
