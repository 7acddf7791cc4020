-- uses: stg_sales, stg_stock
WITH compared AS (
    SELECT month_key,
           sum(ifnull(quantity, 0)) FILTER (is_sale) AS sold,
           sum(ifnull(quantity, 0)) FILTER (NOT is_sale) AS recorded
    FROM (SELECT *, true AS is_sale FROM stg_sales
          UNION ALL BY NAME
          SELECT *, false AS is_sale FROM stg_stock)
    WHERE sku IS NOT NULL
    GROUP BY month_key, transaction_date, customer_name, sku
)
SELECT month_key,
       CASE WHEN sold = recorded THEN 'equal'
            WHEN sold <> recorded THEN 'different'
            WHEN sold IS NULL THEN 'stock_only'
            ELSE 'sales_only' END AS outcome,
       count(*) AS key_count,
       ifnull(sum(sold), 0)::DECIMAL(22, 2) AS sales_units,
       ifnull(sum(recorded), 0)::DECIMAL(22, 2) AS stock_units
FROM compared
GROUP BY 1, 2
