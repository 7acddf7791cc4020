-- uses: stg_sales
SELECT raw_id, sku, unit_price, median_price,
       if(unit_price > median_price, 'high', 'low') AS direction
FROM stg_sales JOIN (
    SELECT sku, list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS median_price
    FROM stg_sales
    WHERE unit_price > 0
    GROUP BY sku
    HAVING count(*) >= 5
) USING (sku)
WHERE unit_price > 0 AND (unit_price > 3 * median_price OR 3 * unit_price < median_price)
