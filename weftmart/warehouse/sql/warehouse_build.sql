-- uses: monthly_revenue, daily_sales_trend, top_products, customer_segments, size_distribution
SELECT model, namespace, kind AS materialized, row_count, revenue::DECIMAL(22, 2) AS revenue
FROM (
    SELECT 'stg_sales', 'staging', 'view', count(*), sum(gross_amount) FROM stg_sales
    UNION ALL
    SELECT 'stg_stock', 'staging', 'view', count(*), sum(gross_amount) FROM stg_stock
    UNION ALL
    SELECT 'dim_date', 'warehouse', 'table', count(*), NULL FROM dim_date
    UNION ALL
    SELECT 'dim_customer', 'warehouse', 'table', count(*), sum(total_revenue) FROM dim_customer
    UNION ALL
    SELECT 'dim_product', 'warehouse', 'table', count(*), sum(total_revenue) FROM dim_product
    UNION ALL
    SELECT 'fact_sales', 'warehouse', 'table', count(*), sum(gross_amount) FROM fact_sales
    UNION ALL
    SELECT 'monthly_revenue', 'warehouse', 'view', count(*), sum(total_revenue) FROM monthly_revenue
    UNION ALL
    SELECT 'daily_sales_trend', 'warehouse', 'view', count(*), sum(daily_revenue)
    FROM daily_sales_trend
    UNION ALL
    SELECT 'top_products', 'warehouse', 'view', count(*), sum(total_revenue) FROM top_products
    UNION ALL
    SELECT 'customer_segments', 'warehouse', 'view', count(*), sum(total_revenue)
    FROM customer_segments
    UNION ALL
    SELECT 'size_distribution', 'warehouse', 'view', count(*), sum(total_revenue)
    FROM size_distribution
) AS measured (model, namespace, kind, row_count, revenue)
