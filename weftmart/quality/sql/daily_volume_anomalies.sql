WITH counted AS (
    SELECT transaction_date AS day, count(*) AS n FROM sales_transactions GROUP BY 1
), days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS transaction_date
    FROM counted
)
SELECT transaction_date,
       max(ifnull(n, 0)) FILTER (weeks = 0) AS row_count,
       quantile_disc(ifnull(n, 0), 0.5) FILTER (weeks > 0) AS usual_rows,
       if(row_count = 0, 'missing', if(row_count < usual_rows, 'low', 'high')) AS finding
FROM (SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS weeks FROM days)
LEFT JOIN counted ON day = transaction_date - 7 * weeks
WHERE transaction_date - 7 * weeks >= (SELECT min(day) FROM counted)
GROUP BY transaction_date
HAVING row_count NOT BETWEEN usual_rows / 2 AND usual_rows * 2
