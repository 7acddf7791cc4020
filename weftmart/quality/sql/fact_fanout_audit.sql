-- uses: stg_sales
SELECT sku, ifnull(s.size, 'UNKNOWN') AS size,
       count(DISTINCT [style, s.size]) AS product_count, count(*) AS line_count,
       line_count * (product_count - 1) AS extra_rows,
       (ifnull(sum(gross_amount), 0) * (product_count - 1))::DECIMAL(22, 2) AS extra_revenue
FROM stg_sales s
WHERE sku IS NOT NULL
GROUP BY 1, 2
HAVING product_count > 1
