-- uses: fact_sales
WITH sizes AS (
    SELECT ifnull(size, 'UNKNOWN') AS size, count(*) AS transaction_count,
           sum(quantity)::DECIMAL(22, 2) AS total_units_sold,
           sum(gross_amount)::DECIMAL(22, 2) AS total_revenue,
           ((sum(unit_price) * 1000)::BIGINT // count(unit_price) * 0.001)::DECIMAL(12, 2)
               AS avg_unit_price
    FROM fact_sales
    GROUP BY 1
)
SELECT *,
       ((total_revenue * 10000000)::BIGINT
        // nullif((sum(total_revenue) OVER () * 100)::BIGINT, 0) * 0.001)::DECIMAL(22, 2)
           AS pct_of_revenue,
       ((total_units_sold * 10000000)::BIGINT
        // (sum(total_units_sold) OVER () * 100)::BIGINT * 0.001)::DECIMAL(22, 2) AS pct_of_units
FROM sizes
