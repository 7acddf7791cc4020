-- uses: fact_sales
SELECT sale_id, transaction_id, quantity, unit_price, gross_amount,
       (quantity::DECIMAL(20, 2) * unit_price)::DECIMAL(23, 4) AS undiscounted_amount
FROM fact_sales
WHERE list_min([quantity, unit_price, gross_amount]) <= 0
   OR 2 * gross_amount > 3 * undiscounted_amount
