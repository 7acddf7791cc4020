WITH counted AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (
        SELECT 'sales_transactions' AS table_name, COLUMNS(*)::VARCHAR FROM sales_transactions
        UNION ALL BY NAME
        SELECT 'stock_inventory' AS table_name, COLUMNS(*)::VARCHAR FROM stock_inventory
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
    GROUP BY ALL
), known (table_name, column_name, is_text) AS (
    SELECT 'sales_transactions', column_name, column_type = 'VARCHAR'
    FROM (DESCRIBE sales_transactions)
    UNION ALL
    SELECT 'stock_inventory', column_name, column_type = 'VARCHAR' FROM (DESCRIBE stock_inventory)
)
SELECT table_name, column_name,
       ifnull(sum(n), 0)::BIGINT AS row_count,
       ifnull(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_count,
       count(value) AS distinct_count,
       ifnull(max(n) FILTER (value IS NOT NULL), 0) AS top_value_count,
       if(is_text, ifnull(sum(n) FILTER (regexp_full_match(value, ' *')), 0), NULL)::BIGINT
           AS blank_count,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM known LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
