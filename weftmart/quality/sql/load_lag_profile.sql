WITH lags AS (
    SELECT (loaded_at::DATE - transaction_date)::INT AS lag_days, gross_amount
    FROM sales_transactions
    WHERE lag_days IS NOT NULL
)
SELECT lag_days, count(*) AS row_count, ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue,
       ((SELECT count(*) FROM lags earlier WHERE earlier.lag_days <= lags.lag_days) * 100000
        // (SELECT count(*) FROM lags) * 0.001)::DECIMAL(5, 2) AS arrived_pct
FROM lags
GROUP BY lag_days
