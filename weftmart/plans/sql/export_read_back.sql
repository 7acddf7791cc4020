-- uses: fact_sales
SELECT sale_id, sale_date, nullif(customer_name, '') AS customer_name, customer_tier, product_key,
       nullif(sku, '') AS sku, nullif(size, '') AS size, nullif(month_year, '') AS month_year,
       quantity, gross_amount, discount_amount, loaded_at
FROM fact_sales JOIN dim_customer USING (customer_key)
