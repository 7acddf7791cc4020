-- uses: parsed_lines
SELECT report_id, line_no,
       fields[list_position(headings, 'DATE')] AS date_text,
       fields[list_position(headings, 'Months')] AS month_text,
       fields[list_position(headings, 'CUSTOMER')] AS customer_text,
       fields[list_position(headings, 'Style')] AS style_text,
       fields[list_position(headings, 'SKU')] AS sku_text,
       fields[list_position(headings, 'Size')] AS size_text,
       fields[list_position(headings, 'PCS')] AS pcs_text,
       fields[list_position(headings, 'RATE')] AS rate_text,
       fields[list_position(headings, 'GROSS AMT')] AS gross_text
FROM parsed_lines
WHERE outcome = 'sales'
