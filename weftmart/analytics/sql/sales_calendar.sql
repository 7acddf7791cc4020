-- uses: dim_date, stg_sales
SELECT dim_date.*, count(raw_id) AS line_count,
       ifnull(sum(quantity), 0)::DECIMAL(22, 2) AS units,
       ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM dim_date LEFT JOIN stg_sales ON transaction_date = full_date
GROUP BY ALL
