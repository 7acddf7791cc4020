WITH cut AS (
    SELECT report_id, line_no,
           min(line_no) OVER (PARTITION BY report_id) AS top,
           string_split(regexp_replace(line_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',') AS p
    FROM report_lines
), with_header AS (
    SELECT *, min(line_no) FILTER (
               line_no > top AND len(p) >= 10 AND p[2] = 'CUSTOMER' AND p[3] = 'DATE'
               AND contains(p[-1], 'Stock')
           ) OVER (PARTITION BY report_id) AS stock_header_line
    FROM cut
), with_summary AS (
    SELECT *, min(line_no) FILTER (
               line_no > top AND line_no < stock_header_line AND len(p) >= 10
               AND NOT regexp_full_match(p[2], '[\s\pZ]*(DATE|\d+-\d+-\d+)?[\s\pZ]*')
           ) OVER (PARTITION BY report_id) AS summary_start_line
    FROM with_header
)
SELECT report_id,
       if(stock_header_line IS NULL, 'rejected', 'accepted') AS status,
       summary_start_line,
       stock_header_line,
       sum((line_no < coalesce(summary_start_line, stock_header_line))::INT)::BIGINT - 1
           AS sales_lines,
       sum((line_no < stock_header_line)::INT)::BIGINT - 1 - sales_lines AS summary_lines,
       sum((line_no > stock_header_line)::INT)::BIGINT AS stock_lines
FROM with_summary
GROUP BY report_id, summary_start_line, stock_header_line
