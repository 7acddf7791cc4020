-- uses: monthly_revenue, gross_amount_failures
-- Where the raw ids are unique, the models pass all other checks by their construction.
SELECT 'stg_sales' AS model, 'size' AS column_name, 'accepted_values' AS kind, 'warn' AS severity,
       raw_id::VARCHAR AS row_key, size AS value
FROM stg_sales WHERE NOT regexp_full_match(size, 'S|M|X{0,3}L|[45]XL|FREE|PCS')
UNION ALL
SELECT 'dim_customer', 'total_revenue', 'not_null', 'error', customer_key::VARCHAR, NULL
FROM dim_customer WHERE total_revenue IS NULL
UNION ALL
SELECT 'monthly_revenue', 'total_revenue', 'not_null', 'error', year_month, NULL
FROM monthly_revenue WHERE total_revenue IS NULL
UNION ALL
SELECT 'fact_sales', 'date_key', 'not_null', 'error', sale_id::VARCHAR, NULL
FROM fact_sales WHERE date_key IS NULL
UNION ALL
SELECT 'fact_sales', 'gross_amount', 'not_null', 'error', sale_id::VARCHAR, NULL
FROM fact_sales WHERE gross_amount IS NULL
UNION ALL
SELECT 'fact_sales', 'gross_amount', 'business_rule', 'error', sale_id::VARCHAR,
       gross_amount::VARCHAR
FROM gross_amount_failures
