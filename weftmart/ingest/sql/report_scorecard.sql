-- uses: numbered_sales_section as sales_extract, numbered_stock_section as stock_extract
-- uses: judged_rows
WITH placed AS (
    SELECT *, min(row_index) OVER (PARTITION BY section, report_id, kept_row_index) AS first_here
    FROM judged_rows
    JOIN (SELECT 'sales' AS section, row_index, report_id FROM sales_extract
          UNION ALL
          SELECT 'stock', row_index, report_id FROM stock_extract) USING (section, row_index)
)
SELECT section, report_id, count(*) AS extracted_rows,
       count(*) FILTER (kept_row_index IS NULL) AS unusable_rows,
       count(*) FILTER (kept_row_index IS NOT NULL AND row_index > first_here) AS repeated_rows,
       count(*) FILTER (row_index = kept_row_index) AS new_rows,
       count(*) FILTER (row_index = first_here AND row_index > kept_row_index) AS resent_rows
FROM placed
GROUP BY section, report_id
