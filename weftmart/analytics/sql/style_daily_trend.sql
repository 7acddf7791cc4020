-- uses: stg_sales
WITH grid AS (
    SELECT style, DATE '2021-06-01' + unnest(range(334))::INT AS transaction_date
    FROM stg_sales
    WHERE style IS NOT NULL AND transaction_date - DATE '2021-06-01' BETWEEN 0 AND 333
    GROUP BY style
)
SELECT style, transaction_date AS sale_date,
       ifnull(sum(quantity), 0)::DECIMAL(22, 2) AS daily_units,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS daily_revenue,
       ((sum(daily_revenue) OVER recent * 1000)::BIGINT // count(*) OVER recent * 0.001)
           ::DECIMAL(22, 2) AS moving_avg_7d_revenue
FROM grid LEFT JOIN stg_sales USING (style, transaction_date)
GROUP BY style, transaction_date
WINDOW recent AS (PARTITION BY style ORDER BY transaction_date ROWS 6 PRECEDING)
