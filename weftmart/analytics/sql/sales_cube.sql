-- uses: dim_customer
SELECT ifnull(m, 'all') AS month_key, ifnull(t, 'all') AS customer_tier, ifnull(s, 'all') AS size,
       count(*) AS line_count, count(DISTINCT customer_name) AS active_customers,
       sum(quantity)::DECIMAL(22, 2) AS units,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, month_key AS m, customer_tier AS t, ifnull(size, 'UNKNOWN') AS s
      FROM stg_sales JOIN dim_customer USING (customer_name))
GROUP BY CUBE (m, t, s)
HAVING count(*) > 0
