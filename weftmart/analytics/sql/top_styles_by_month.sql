-- uses: stg_sales
WITH ranked AS (
    SELECT month_key, style, ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue,
           sum(quantity)::DECIMAL(22, 2) AS units,
           dense_rank() OVER (PARTITION BY month_key ORDER BY revenue DESC) AS revenue_rank
    FROM stg_sales
    WHERE style IS NOT NULL
    GROUP BY month_key, style
)
SELECT cur.*, prev.revenue_rank AS previous_rank
FROM ranked cur
LEFT JOIN ranked prev
    ON prev.style = cur.style
    AND prev.month_key = strftime((cur.month_key || '-01')::DATE - 1, '%Y-%m')
WHERE cur.revenue_rank <= 10
