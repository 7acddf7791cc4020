-- uses: numbered_sales_section as sales_extract, numbered_stock_section as stock_extract
-- uses: typed_rows
WITH kept AS (
    SELECT DISTINCT ON (section, report_id, transaction_date, customer_name, sku, size) *
    FROM typed_rows
    JOIN (SELECT 'sales' AS section, row_index, report_id FROM sales_extract
          UNION ALL
          SELECT 'stock', row_index, report_id FROM stock_extract) USING (section, row_index)
    WHERE transaction_date IS NOT NULL AND customer_name IS NOT NULL
    ORDER BY row_index
)
SELECT report_id, status,
       count(*) FILTER (section = 'sales') AS sales_rows,
       count(*) FILTER (section = 'stock') AS stock_rows,
       ifnull(sum(gross_amount) FILTER (section = 'sales'), 0)::DECIMAL(22, 2) AS sales_revenue,
       ifnull(sum(stock), 0)::BIGINT AS stock_total
FROM report_section_bounds LEFT JOIN kept USING (report_id)
GROUP BY report_id, status
