-- uses: sku_price_history
WITH changes AS (
    SELECT sku, valid_from AS change_date, previous_price, unit_price,
           greatest(valid_from - 28, lag(valid_from) OVER (PARTITION BY sku ORDER BY valid_from) + 1)
               AS first_day,
           least(valid_from + 28, valid_to - 1, (SELECT max(transaction_date) FROM stg_sales))
               AS last_day
    FROM sku_price_history
    QUALIFY previous_price IS NOT NULL
), windows AS (
    SELECT sku, change_date, previous_price, c.unit_price,
           (change_date - first_day)::INT AS days_before, (last_day - change_date)::INT AS days_after,
           sum(if(transaction_date < change_date, quantity, 0))::DECIMAL(22, 2) AS units_before,
           sum(if(transaction_date > change_date, quantity, 0))::DECIMAL(22, 2) AS units_after
    FROM changes c JOIN stg_sales USING (sku)
    WHERE transaction_date BETWEEN first_day AND last_day
    GROUP BY ALL
)
SELECT *,
       ((units_before * 100000)::BIGINT // nullif(days_before, 0) * 0.00001)::DECIMAL(24, 4)
           AS daily_units_before,
       ((units_after * 100000)::BIGINT // nullif(days_after, 0) * 0.00001)::DECIMAL(24, 4)
           AS daily_units_after,
       (((units_after * days_before - units_before * days_after) * 10000000)::BIGINT
        // nullif((units_before * days_after * 100)::BIGINT, 0) * 0.001)::DECIMAL(22, 2) AS change_pct
FROM windows
