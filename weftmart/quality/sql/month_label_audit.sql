-- uses: stg_sales
SELECT month_key,
       CASE WHEN ifnull(label, '') = '' THEN 'missing'
            WHEN label = upper(strftime(transaction_date, '%b-%y')) THEN 'agrees'
            WHEN label IN (SELECT upper(strftime(make_date(2000 + y, m, 1), '%b-%y'))
                           FROM range(100) years (y), range(1, 13) months (m)) THEN 'other_month'
            ELSE 'free_text'
       END AS finding,
       count(*) AS line_count, ifnull(sum(gross_amount), 0)::DECIMAL(22, 2) AS revenue
FROM (SELECT *, upper(trim(month_year, ' ')) AS label FROM stg_sales)
GROUP BY 1, 2
