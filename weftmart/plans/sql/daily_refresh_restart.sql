-- uses: daily_refresh
WITH outcome AS (
    SELECT max(failed_checks) = 0 AS passed,
           sum(row_count) FILTER (dataset IN ('sales_transactions', 'stock_inventory')) AS loaded,
           sum(row_count) FILTER (dataset LIKE 'stg%') AS staged,
           sum(row_count) FILTER (dataset LIKE 'dim%' OR dataset = 'fact_sales') AS star,
           sum(row_count) FILTER (export_status IS NOT NULL) AS exportable
    FROM daily_refresh
)
SELECT unnest(['etl', 'staging', 'marts', 'analytics', 'checks', 'export', 'summary']) AS stage,
       unnest(repeat(['success'], 4)
              || if(passed, repeat(['success'], 3), ['failed', 'skipped', 'skipped'])) AS status,
       unnest([2, 1, 2, 1] || if(passed, [1, 1, 1], [3, 0, 0])) AS attempts,
       unnest([loaded, staged, star, exportable - star, NULL, if(passed, exportable, NULL), NULL])
           ::BIGINT AS row_count
FROM outcome
