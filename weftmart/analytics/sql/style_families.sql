-- uses: stg_sales, stg_stock
WITH RECURSIVE booked AS (
    SELECT DISTINCT style, sku
    FROM (FROM stg_sales UNION ALL BY NAME FROM stg_stock)
    WHERE style IS NOT NULL
), reached (origin, member) AS (
    SELECT style, style FROM booked
    UNION
    SELECT origin, b.style
    FROM reached JOIN booked a ON a.style = member JOIN booked b ON b.sku = a.sku AND a.sku <> ''
)
SELECT origin AS style, min(member) AS family, count(*) AS family_size,
       ifnull(sum(revenue), 0)::DECIMAL(22, 2) AS family_revenue
FROM reached
LEFT JOIN (SELECT style AS member, sum(gross_amount) AS revenue FROM stg_sales GROUP BY 1)
    USING (member)
GROUP BY origin
