-- uses: stg_sales
SELECT transaction_date AS sale_date, ifnull(size, 'UNKNOWN') AS size, count(*) AS line_count,
       sum(quantity)::DECIMAL(22, 2) AS units,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM stg_sales
GROUP BY 1, 2
