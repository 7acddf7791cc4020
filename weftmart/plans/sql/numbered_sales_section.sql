-- uses: extract_sales_section
SELECT row_number() OVER (ORDER BY report_id, line_no) AS row_index, * FROM extract_sales_section
