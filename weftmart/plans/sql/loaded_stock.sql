-- uses: etl_full_load
SELECT * EXCLUDE (target, size), NULL::TIMESTAMP AS loaded_at
FROM etl_full_load
WHERE target = 'stock_inventory'
