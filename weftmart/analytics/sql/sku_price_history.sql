-- uses: stg_sales
WITH daily AS (
    SELECT DISTINCT ON (sku, transaction_date) sku, transaction_date, unit_price
    FROM stg_sales
    WHERE sku IS NOT NULL AND unit_price > 0
    GROUP BY sku, transaction_date, unit_price
    ORDER BY count(*) DESC, unit_price
), runs AS (
    SELECT sku, min(transaction_date) AS valid_from, unit_price, count(*) AS sale_days
    FROM (SELECT *, rank() OVER (PARTITION BY sku ORDER BY transaction_date)
                    - rank() OVER (PARTITION BY sku, unit_price ORDER BY transaction_date) AS island
          FROM daily)
    GROUP BY sku, unit_price, island
)
SELECT sku, valid_from, lead(valid_from) OVER by_start AS valid_to, unit_price,
       lag(unit_price) OVER by_start AS previous_price, sale_days
FROM runs
WINDOW by_start AS (PARTITION BY sku ORDER BY valid_from)
