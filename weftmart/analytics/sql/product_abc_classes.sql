-- uses: stg_sales
SELECT sku, revenue, row_number() OVER best_first AS place,
       (sum(revenue) OVER best_first)::DECIMAL(22, 2) AS cumulative_revenue,
       CASE WHEN cumulative_revenue - revenue < 0.80 * sum(revenue) OVER () THEN 'A'
            WHEN cumulative_revenue - revenue < 0.95 * sum(revenue) OVER () THEN 'B'
            ELSE 'C' END AS abc_class
FROM (SELECT sku, sum(gross_amount)::DECIMAL(22, 2) AS revenue FROM stg_sales GROUP BY sku)
WHERE sku IS NOT NULL AND revenue > 0
WINDOW best_first AS (ORDER BY revenue DESC, sku)
