-- uses: parsed_lines
SELECT report_id, outcome, count(*) AS line_count, min(line_no) AS first_line_no
FROM parsed_lines
GROUP BY ALL
