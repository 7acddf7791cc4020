-- uses: stg_sales
SELECT first_raw_id, transaction_date, customer_name, sku, size, count(*) AS line_count,
       count(DISTINCT [quantity, unit_price, gross_amount]) AS amount_versions,
       coalesce(sum(gross_amount) FILTER (raw_id > first_raw_id), 0)::DECIMAL(22, 2)
           AS excess_revenue
FROM (SELECT *, min(raw_id) OVER (PARTITION BY transaction_date, customer_name, sku, size)
                    AS first_raw_id
      FROM stg_sales)
GROUP BY ALL
HAVING line_count > 1
