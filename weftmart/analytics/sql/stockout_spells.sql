-- uses: stg_sales, daily_stock_levels
WITH spells AS (
    SELECT e.sku, min(e.recorded_on) AS out_from, filled.recorded_on AS restocked_on
    FROM (FROM daily_stock_levels WHERE stock_level <= 0) e
    ASOF LEFT JOIN (FROM daily_stock_levels WHERE stock_level > 0) filled
        ON filled.sku = e.sku AND e.recorded_on < filled.recorded_on
    GROUP BY e.sku, filled.recorded_on
)
SELECT spells.*, (restocked_on - out_from)::INT AS days_out,
       ifnull(sum(quantity), 0)::DECIMAL(22, 2) AS units_sold
FROM spells
LEFT JOIN stg_sales s
    ON s.sku = spells.sku AND transaction_date >= out_from
    AND transaction_date < ifnull(restocked_on, 'infinity'::DATE)
GROUP BY ALL
