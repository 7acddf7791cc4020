-- uses: dim_date, dim_customer, sold_products
SELECT row_number() OVER (
           ORDER BY transaction_date, customer_name, line.sku NULLS LAST, line.size NULLS LAST,
                    raw_id
       ) AS sale_id,
       raw_id,
       (SELECT date_key FROM dim_date WHERE full_date = transaction_date) AS date_key,
       customer_key, product_key, transaction_date AS sale_date, quantity, gross_amount
FROM stg_sales line
JOIN dim_customer USING (customer_name)
LEFT JOIN sold_products product
    ON product.sku = line.sku AND product.style IS NOT DISTINCT FROM line.style
    AND product.size IS NOT DISTINCT FROM line.size
