-- uses: fact_sales
WITH trend_days AS (
    SELECT d.full_date AS sale_date, d.date_key, rtrim(d.day_name) AS day_name, d.is_weekend, sold.*
    FROM dim_date d, LATERAL (
        SELECT count(*) AS daily_transactions,
               ifnull(sum(quantity), 0)::DECIMAL(22, 2) AS daily_units,
               ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS daily_revenue
        FROM fact_sales f
        WHERE f.sale_date = d.full_date
    ) sold
    WHERE d.date_key BETWEEN 20210601 AND 20220430
)
SELECT *, (SELECT ((sum(daily_revenue) * 1000)::BIGINT // count(*) * 0.001)::DECIMAL(22, 2)
           FROM trend_days recent
           WHERE t.sale_date - recent.sale_date BETWEEN 0 AND 6) AS moving_avg_7d_revenue
FROM trend_days t
