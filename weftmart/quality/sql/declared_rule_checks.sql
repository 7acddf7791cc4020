WITH counted AS (
    SELECT tbl, col, value, count(*) AS n
    FROM (
        SELECT 'sales_transactions' AS tbl, COLUMNS(*)::VARCHAR FROM sales_transactions
        UNION ALL BY NAME
        SELECT 'stock_inventory' AS tbl, COLUMNS(*)::VARCHAR FROM stock_inventory
        UNION ALL BY NAME
        SELECT 'pending_sales' AS tbl, COLUMNS(*)::VARCHAR FROM pending_sales
        UNION ALL BY NAME
        SELECT 'etl_log' AS tbl, COLUMNS(*)::VARCHAR FROM etl_log
    ) UNPIVOT INCLUDE NULLS (value FOR col IN (COLUMNS(* EXCLUDE (tbl))))
    GROUP BY ALL
), known (tbl, col, col_type) AS (
    SELECT 'sales_transactions', column_name, column_type FROM (DESCRIBE sales_transactions)
    UNION ALL
    SELECT 'stock_inventory', column_name, column_type FROM (DESCRIBE stock_inventory)
    UNION ALL
    SELECT 'pending_sales', column_name, column_type FROM (DESCRIBE pending_sales)
    UNION ALL
    SELECT 'etl_log', column_name, column_type FROM (DESCRIBE etl_log)
), runnable AS (
    SELECT r.*
    FROM quality_rules r
    JOIN known c ON c.tbl = checked_table AND c.col = checked_column
    LEFT JOIN known p ON p.tbl = parent_table AND p.col = parent_column
    WHERE kind IN ('not_null', 'unique')
       OR kind = 'accepted_values' AND c.col_type = 'VARCHAR'
       OR kind = 'relationships' AND c.col_type = p.col_type
), failing AS (
    SELECT rule_id, c.value, c.n
    FROM runnable
    JOIN counted c ON c.tbl = checked_table AND c.col = checked_column
    LEFT JOIN counted p ON p.tbl = parent_table AND p.col = parent_column AND p.value = c.value
    WHERE CASE WHEN c.value IS NULL THEN kind = 'not_null'
               WHEN kind = 'unique' THEN c.n > 1
               WHEN kind = 'accepted_values'
                   THEN NOT coalesce(list_contains(accepted, c.value), false)
               WHEN kind = 'relationships' THEN p.value IS NULL END
), results AS (
    SELECT rule_id, coalesce(sum(n), 0)::BIGINT AS failing_rows, count(value) AS failing_values
    FROM runnable LEFT JOIN failing USING (rule_id)
    GROUP BY rule_id
)
SELECT rule_id, failing_rows, failing_values,
       CASE WHEN failing_rows IS NULL THEN 'invalid'
            WHEN failing_rows = 0 THEN 'pass'
            WHEN severity = 'warn' THEN 'warn'
            ELSE 'fail' END AS status
FROM quality_rules LEFT JOIN results USING (rule_id)
