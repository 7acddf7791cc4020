-- uses: stg_sales
SELECT ifnull(strftime(t.loaded_at, '%Y-%m-%d'), 'none') AS load_day,
       count(*) AS row_count, count(*) - count(raw_id) AS rejected_rows,
       count(raw_id) AS staged_rows,
       count(*) FILTER (abs(s.gross_amount - s.quantity::DECIMAL(20, 2) * s.unit_price) > 1)
           AS amount_mismatches,
       count(*) FILTER (s.loaded_at::DATE > s.transaction_date + 1) AS late_rows
FROM sales_transactions t LEFT JOIN stg_sales s ON raw_id = id
GROUP BY 1
