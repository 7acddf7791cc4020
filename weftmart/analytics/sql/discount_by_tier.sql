-- uses: dim_customer
SELECT month_key, customer_tier, count(*) AS line_count,
       count(*) FILTER (gap < -1) AS rebate_lines, count(*) FILTER (gap > 1) AS surcharge_lines,
       sum(quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(22, 2) AS expected_revenue,
       sum(if(gap < -1, gap, 0))::DECIMAL(22, 2) AS rebate_total,
       sum(if(gap > 1, gap, 0))::DECIMAL(22, 2) AS surcharge_total
FROM (SELECT *, gross_amount - quantity::DECIMAL(20, 2) * unit_price AS gap FROM stg_sales)
JOIN dim_customer USING (customer_name)
WHERE gap IS NOT NULL
GROUP BY 1, 2
