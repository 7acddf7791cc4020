SELECT pending_id, p.transaction_date, (mark - p.transaction_date)::INT AS days_behind,
       CASE WHEN count(id) = 0 THEN 'missing'
            WHEN bool_or([s.quantity, s.unit_price, s.gross_amount]
                         IS NOT DISTINCT FROM [p.quantity, p.unit_price, p.gross_amount])
                THEN 'resent'
            ELSE 'changed' END AS finding,
       count(id) AS stored_rows, p.gross_amount
FROM pending_sales p
JOIN (SELECT max(transaction_date) AS mark FROM sales_transactions) ON p.transaction_date <= mark
LEFT JOIN sales_transactions s
    ON s.transaction_date = p.transaction_date AND s.customer_name = p.customer_name
    AND s.sku IS NOT DISTINCT FROM p.sku AND s.size IS NOT DISTINCT FROM p.size
GROUP BY pending_id, p.transaction_date, mark, p.gross_amount
