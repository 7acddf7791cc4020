-- uses: etl_full_load
SELECT * EXCLUDE (target, stock), NULL::TIMESTAMP AS loaded_at
FROM etl_full_load
WHERE target = 'sales_transactions'
