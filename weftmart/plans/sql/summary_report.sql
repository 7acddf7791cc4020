-- uses: warehouse_build
SELECT metric, value::DECIMAL(22, 2) AS value, 'ok' AS status
FROM (
    SELECT unnest(['customers', 'total_units', 'total_revenue', 'avg_order_value']),
           unnest([count(DISTINCT customer_key), sum(quantity), sum(gross_amount),
                   ((sum(gross_amount) * 1000)::BIGINT // count(gross_amount) * 0.001)
                       ::DECIMAL(22, 2)])
    FROM fact_sales
    UNION ALL
    SELECT 'raw.sales_transactions', count(*) FROM sales_transactions
    UNION ALL
    SELECT 'raw.stock_inventory', count(*) FROM stock_inventory
    UNION ALL
    SELECT 'warehouse.' || model, row_count
    FROM warehouse_build b
    WHERE b.materialized = 'table' OR model IN ('monthly_revenue', 'top_products')
) AS metrics (metric, value)
