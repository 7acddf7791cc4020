-- uses: quality_suite
SELECT failed_checks, warned_checks, row_count AS fact_rows, ifnull(revenue, 0) AS fact_revenue,
       failed_checks = 0 AS exported
FROM warehouse_build, (
    SELECT count(*) FILTER (status = 'fail') AS failed_checks,
           count(*) FILTER (status = 'warn') AS warned_checks
    FROM quality_suite
)
WHERE model = 'fact_sales'
