-- uses: warehouse_build, gross_amount_failures
WITH counted AS (
    SELECT model, column_name, value, count(*) AS n
    FROM (
        SELECT 'sales_transactions' AS model, COLUMNS(*)::VARCHAR FROM sales_transactions
        UNION ALL BY NAME
        SELECT 'stock_inventory' AS model, COLUMNS(*)::VARCHAR FROM stock_inventory
        UNION ALL BY NAME
        SELECT 'stg_sales' AS model, COLUMNS(*)::VARCHAR FROM stg_sales
        UNION ALL BY NAME
        SELECT 'stg_stock' AS model, COLUMNS(*)::VARCHAR FROM stg_stock
        UNION ALL BY NAME
        SELECT 'dim_date' AS model, COLUMNS(*)::VARCHAR FROM dim_date
        UNION ALL BY NAME
        SELECT 'dim_customer' AS model, COLUMNS(*)::VARCHAR FROM dim_customer
        UNION ALL BY NAME
        SELECT 'customer_segments' AS model, COLUMNS(*)::VARCHAR FROM customer_segments
        UNION ALL BY NAME
        SELECT 'dim_product' AS model, COLUMNS(*)::VARCHAR FROM dim_product
        UNION ALL BY NAME
        SELECT 'top_products' AS model, COLUMNS(*)::VARCHAR FROM top_products
        UNION ALL BY NAME
        SELECT 'fact_sales' AS model, COLUMNS(*)::VARCHAR FROM fact_sales
        UNION ALL BY NAME
        SELECT 'monthly_revenue' AS model, COLUMNS(*)::VARCHAR FROM monthly_revenue
        UNION ALL BY NAME
        SELECT 'size_distribution' AS model, COLUMNS(*)::VARCHAR FROM size_distribution
        UNION ALL BY NAME
        SELECT 'daily_sales_trend' AS model, COLUMNS(*)::VARCHAR FROM daily_sales_trend
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (model))))
    GROUP BY ALL
), identifying (model, names) AS (
    VALUES ('sales_transactions', ['id']),
           ('stock_inventory', ['id']),
           ('stg_sales', ['raw_id', 'transaction_id']),
           ('stg_stock', ['raw_id']),
           ('dim_date', ['date_key', 'full_date']),
           ('dim_customer', ['customer_key', 'customer_name']),
           ('customer_segments', ['customer_key', 'customer_name']),
           ('dim_product', ['product_key']),
           ('top_products', ['product_key']),
           ('fact_sales', ['sale_id']),
           ('monthly_revenue', ['year_month']),
           ('size_distribution', ['size']),
           ('daily_sales_trend', ['sale_date'])
), required (model, names) AS (
    VALUES ('stg_sales', ['transaction_date', 'customer_name', 'quantity']),
           ('stg_stock', ['transaction_date', 'customer_name']),
           ('dim_date', ['year', 'month_num', 'day_of_week']),
           ('dim_customer', ['customer_tier', 'total_revenue', 'first_purchase_date']),
           ('dim_product', ['sku', 'stock_status']),
           ('fact_sales', ['date_key', 'customer_key', 'quantity', 'gross_amount']),
           ('monthly_revenue', ['total_revenue']),
           ('top_products', ['revenue_rank'])
), listed (model, column_name, kind, severity, allowed) AS (
    VALUES ('stg_sales', 'size', 'accepted_values', 'warn',
            ['S', 'M', 'L', 'XL', 'XXL', 'XXXL', '4XL', '5XL', 'FREE', 'PCS']),
           ('dim_date', 'month_num', 'accepted_values', 'error', range(1, 13)::VARCHAR[]),
           ('dim_date', 'day_of_week', 'accepted_values', 'error', range(7)::VARCHAR[]),
           ('dim_customer', 'customer_tier', 'accepted_values', 'error',
            ['Platinum', 'Gold', 'Silver', 'Bronze']),
           ('dim_product', 'stock_status', 'accepted_values', 'error',
            ['In Stock', 'Low Stock', 'Out of Stock'])
), related (column_name, parent, severity) AS (
    VALUES ('date_key', 'dim_date', 'warn'),
           ('customer_key', 'dim_customer', 'error'),
           ('product_key', 'dim_product', 'warn')
), checks AS (
    SELECT model, unnest(names) AS column_name, 'unique' AS kind, 'error' AS severity
    FROM identifying
    UNION ALL BY NAME
    SELECT model, unnest(names) AS column_name, 'not_null' AS kind, 'error' AS severity
    FROM (FROM identifying UNION ALL FROM required)
    UNION ALL BY NAME
    FROM listed
    UNION ALL BY NAME
    SELECT 'fact_sales' AS model, 'relationships' AS kind, * FROM related
), found AS (
    SELECT k.model, k.column_name, kind, severity,
           coalesce(sum(CASE WHEN c.value IS NULL THEN if(kind = 'not_null', c.n, 0)
                             WHEN kind = 'unique' AND c.n > 1 THEN 1
                             WHEN kind = 'accepted_values' AND c.value NOT IN allowed THEN 1
                             WHEN kind = 'relationships' AND p.value IS NULL THEN c.n
                        END), 0)::BIGINT AS failures
    FROM checks k
    LEFT JOIN counted c ON c.model = k.model AND c.column_name = k.column_name
    LEFT JOIN counted p
        ON p.model = k.parent AND p.column_name = k.column_name AND p.value = c.value
    GROUP BY ALL
    UNION ALL
    SELECT 'fact_sales', 'gross_amount', 'business_rule', 'error', count(*)
    FROM gross_amount_failures
)
SELECT *, if(failures = 0, 'pass', if(severity = 'warn', 'warn', 'fail')) AS status FROM found
