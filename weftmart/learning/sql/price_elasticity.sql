-- uses: stg_sales
SELECT style, count(*) AS line_count,
       covar_pop(ln(quantity), ln(unit_price)) / var_pop(ln(unit_price)) AS elasticity,
       avg(ln(quantity)) - elasticity * avg(ln(unit_price)) AS intercept
FROM stg_sales
WHERE style IS NOT NULL AND unit_price > 0
GROUP BY style
HAVING line_count >= 10 AND count(DISTINCT unit_price) >= 2
