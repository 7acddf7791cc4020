-- uses: report_section_bounds
WITH tops AS (
    SELECT report_id, min(line_no) AS top FROM report_lines GROUP BY report_id
), placed AS (
    SELECT *, if(line_no >= stock_header_line, stock_header_line, top) AS header_line,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS raw_fields
    FROM report_lines JOIN report_section_bounds USING (report_id) JOIN tops USING (report_id)
)
SELECT p.report_id, p.line_no,
       CASE WHEN status = 'rejected' THEN 'rejected_report'
            WHEN p.line_no = header_line THEN 'header'
            WHEN p.line_no BETWEEN summary_start_line AND stock_header_line THEN 'summary'
            WHEN regexp_full_match(p.line_text, '[\s\pZ]*') THEN 'blank'
            WHEN NOT regexp_full_match(p.line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
                THEN 'broken_quoting'
            WHEN len(raw_fields) > len(string_split(h.line_text, ',')) THEN 'too_many_fields'
            WHEN header_line = top THEN 'sales'
            ELSE 'stock' END AS outcome,
       string_split(h.line_text, ',') AS headings,
       [if(v IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                 '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
           NULL, v)
        FOR v IN [if(f[1] = '"', replace(f[2:-2], '""', '"'), f) FOR f IN raw_fields]] AS fields
FROM placed p JOIN report_lines h ON h.report_id = p.report_id AND h.line_no = p.header_line
