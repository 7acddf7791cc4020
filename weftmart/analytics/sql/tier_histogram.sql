-- uses: dim_customer
SELECT customer_tier, count(*) AS customer_count,
       ifnull(sum(c.total_revenue), 0)::DECIMAL(22, 2) AS total_revenue
FROM dim_customer c
GROUP BY customer_tier
