-- uses: loaded_sales as sales_transactions, loaded_stock as stock_inventory, quality_suite
SELECT dataset, row_count, revenue::DECIMAL(22, 2) AS revenue, failed_checks, warned_checks,
       if(exported, if(failed_checks = 0, 'success', 'blocked'), NULL) AS export_status
FROM (
    SELECT model, row_count, revenue, namespace = 'warehouse' FROM warehouse_build
    UNION ALL
    SELECT 'sales_transactions', count(*), sum(gross_amount), false FROM sales_transactions
    UNION ALL
    SELECT 'stock_inventory', count(*), sum(gross_amount), false FROM stock_inventory
) AS datasets (dataset, row_count, revenue, exported), (
    SELECT count(*) FILTER (status = 'fail') AS failed_checks,
           count(*) FILTER (status = 'warn') AS warned_checks
    FROM quality_suite
)
