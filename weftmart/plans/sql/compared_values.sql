-- uses: dim_product, monthly_revenue, daily_sales_trend, size_distribution
WITH records (model, row_key, revenue, record) AS (
    SELECT 'fact_sales', transaction_id, gross_amount, t::MAP(TEXT, TEXT) FROM fact_sales t
    UNION ALL
    SELECT 'dim_customer', customer_name, total_revenue, t::MAP(TEXT, TEXT) FROM dim_customer t
    UNION ALL
    SELECT 'dim_product', sku, total_revenue, t::MAP(TEXT, TEXT) FROM dim_product t
    UNION ALL
    SELECT 'monthly_revenue', year_month, total_revenue, t::MAP(TEXT, TEXT) FROM monthly_revenue t
    UNION ALL
    SELECT 'daily_sales_trend', sale_date::TEXT, daily_revenue, t::MAP(TEXT, TEXT)
    FROM daily_sales_trend t
    UNION ALL
    SELECT 'size_distribution', size, total_revenue, t::MAP(TEXT, TEXT) FROM size_distribution t
)
SELECT model, row_key, entry.key AS name, list_sort(list(entry.value)) AS multiset,
       count(*) AS n_rows, sum(revenue) AS revenue
FROM (SELECT *, unnest(map_entries(record)) AS entry FROM records)
WHERE name NOT IN ('sale_id', 'customer_key', 'product_key', 'loaded_at', 'days_since_last_purchase')
GROUP BY ALL
