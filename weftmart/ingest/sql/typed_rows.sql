WITH stripped AS (
    SELECT section, row_index,
           regexp_replace(COLUMNS('.*_text'), '^[\s\pZ]+|[\s\pZ]+$', '', 'g')
    FROM (SELECT 'sales' AS section, * FROM sales_extract
          UNION ALL BY NAME
          SELECT 'stock' AS section, * FROM stock_extract)
), read AS (
    SELECT *,
           regexp_extract(date_text, '^(\d\d?)-(\d\d?)-(\d\d)$', ['m', 'd', 'y']) AS parts,
           [nullif(regexp_extract(replace(t, ',', ''),
                                  '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'), '')
            FOR t IN [pcs_text, rate_text, gross_text, stock_text]] AS numbers,
           if(regexp_full_match(size_text, 's|m|x{0,3}l|[45]xl|[Ff]ree|[Pp]cs'),
              upper(size_text), size_text) AS size,
           coalesce(nullif(sku_text, ''), concat(style_text, '-KR-', size)) AS filled_sku
    FROM stripped
)
SELECT section, row_index,
       try(make_date((parts.y::INT + 31) % 100 + 1969, parts.m::INT, parts.d::INT))
           AS transaction_date,
       month_text AS month_year,
       customer_text AS customer_name,
       style_text AS style,
       CASE WHEN section = 'stock' THEN sku_text
            WHEN NOT regexp_matches(filled_sku, '^-KR-|-KR-$') THEN filled_sku END AS sku,
       size,
       TRY_CAST(numbers[1] AS DECIMAL(10, 2)) AS quantity,
       TRY_CAST(numbers[2] AS DECIMAL(12, 2)) AS unit_price,
       TRY_CAST(numbers[3] AS DECIMAL(12, 2)) AS gross_amount,
       if(TRY_CAST(numbers[4] AS DECIMAL(38, 20)) % 1 = 0,
          TRY_CAST(TRY_CAST(numbers[4] AS DECIMAL(38, 20)) AS INT), NULL) AS stock,
       coalesce(date_text <> '', false) AS has_date_text,
       coalesce(sku_text <> '', false) AS has_sku_text,
       list_count([pcs_text, rate_text, gross_text, stock_text]) AS number_texts
FROM read
