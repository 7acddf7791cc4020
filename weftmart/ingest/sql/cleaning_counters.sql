-- uses: judged_rows
SELECT section,
       count(row_index) AS input_rows,
       count(*) FILTER (has_date_text AND transaction_date IS NULL) AS unparsed_dates,
       coalesce(sum(number_texts), 0)::BIGINT
           - count(quantity) - count(unit_price) - count(gross_amount) - count(stock)
           AS unparsed_numbers,
       count(*) FILTER (NOT has_sku_text) AS missing_skus,
       count(row_index) - count(kept_row_index) AS dropped_rows,
       count(*) FILTER (row_index <> kept_row_index) AS duplicate_rows,
       count(*) FILTER (row_index = kept_row_index) AS clean_rows,
       count(*) FILTER (
           row_index = kept_row_index
           AND abs(gross_amount - quantity::DECIMAL(20, 2) * unit_price) > 1
       ) AS amount_mismatches,
       ((2000 * amount_mismatches + clean_rows) // nullif(2 * clean_rows, 0) * 0.1)::DECIMAL(4, 1)
           AS mismatch_pct
FROM (VALUES ('sales'), ('stock')) AS sections (section) LEFT JOIN judged_rows USING (section)
GROUP BY section
