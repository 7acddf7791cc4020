-- uses: stg_sales, daily_stock_levels
WITH figures AS (
    SELECT sku,
           (SELECT arg_max(stock_level, recorded_on) FROM daily_stock_levels l WHERE l.sku = k.sku)
               AS on_hand,
           (SELECT ifnull(sum(quantity), 0)::DECIMAL(22, 2)
            FROM stg_sales s
            WHERE s.sku = k.sku
              AND transaction_date + 28 > (SELECT max(transaction_date) FROM stg_sales))
               AS units_28d,
           (SELECT max(transaction_date) FROM stg_sales s WHERE s.sku = k.sku) AS last_sale_date
    FROM (SELECT sku FROM stg_sales UNION SELECT sku FROM stg_stock) k
    WHERE sku IS NOT NULL
)
SELECT sku, on_hand, units_28d,
       (if(on_hand < 0, 0, on_hand)::BIGINT * 2800000 // nullif((units_28d * 100)::BIGINT, 0)
        * 0.001)::DECIMAL(22, 2) AS days_of_cover,
       last_sale_date
FROM figures
