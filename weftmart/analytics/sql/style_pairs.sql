-- uses: stg_sales
WITH bought AS (
    SELECT DISTINCT customer_name, transaction_date, style FROM stg_sales WHERE style IS NOT NULL
), buyers AS (
    SELECT style, count(DISTINCT customer_name) AS n FROM bought GROUP BY style
), pairs AS (
    SELECT a.style AS style_a, b.style AS style_b, count(DISTINCT customer_name) AS pair_customers
    FROM bought a JOIN bought b USING (customer_name, transaction_date)
    WHERE a.style < b.style
    GROUP BY 1, 2
)
SELECT pairs.*, a.n AS customers_a, b.n AS customers_b,
       pair_customers * (SELECT count(DISTINCT customer_name) FROM bought) / (a.n * b.n) AS lift
FROM pairs JOIN buyers a ON a.style = style_a JOIN buyers b ON b.style = style_b
WHERE pair_customers >= 3
