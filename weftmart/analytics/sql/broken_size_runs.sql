-- uses: stg_sales, daily_stock_levels
WITH lines AS (
    SELECT style, size, quantity, max(on_hand) OVER (PARTITION BY style, size) <= 0 AS is_out
    FROM stg_sales
    JOIN (SELECT sku, arg_max(stock_level, recorded_on) AS on_hand
          FROM daily_stock_levels
          GROUP BY sku) USING (sku)
    WHERE style IS NOT NULL AND size IS NOT NULL
)
SELECT style, count(DISTINCT size) AS sizes, count(DISTINCT size) FILTER (is_out) AS sizes_out,
       sum(quantity)::DECIMAL(22, 2) AS units_sold,
       ((sum(quantity) FILTER (is_out) * 10000000)::BIGINT // (units_sold * 100)::BIGINT
        * 0.001)::DECIMAL(5, 2) AS out_share_pct
FROM lines
GROUP BY style
HAVING bool_or(is_out) AND NOT bool_and(is_out)
