-- uses: warehouse_build
SELECT model AS dataset, 'success' AS status, row_count, revenue, NULL::VARCHAR AS error
FROM warehouse_build
WHERE namespace = 'warehouse'
