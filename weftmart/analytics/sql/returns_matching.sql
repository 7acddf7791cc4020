-- uses: stg_sales
WITH RECURSIVE returned AS (
    SELECT *, row_number() OVER (PARTITION BY customer_name, sku ORDER BY return_date, return_id) AS n
    FROM (SELECT id AS return_id, transaction_date AS return_date,
                 upper(trim(COLUMNS(['customer_name', 'sku']), ' ')), -quantity AS asked
          FROM sales_transactions t
          WHERE quantity < 0 AND transaction_date IS NOT NULL AND t.customer_name IS NOT NULL)
), sold AS (
    SELECT *, row_number() OVER (PARTITION BY customer_name, sku ORDER BY transaction_date, raw_id) AS m
    FROM stg_sales SEMI JOIN returned USING (customer_name, sku)
), walk AS (
    -- One step per part: the next return and sale, and how much of each is used up already.
    SELECT DISTINCT customer_name, sku, 1 AS n, 1 AS m, 0::DECIMAL(12, 2) AS given, given AS taken,
           NULL::BIGINT AS return_id, 0::BIGINT AS part_no, given AS units, NULL::BIGINT AS sales_id
    FROM returned
    UNION ALL
    SELECT customer_name, sku, n + (given + part = asked)::INT, m + (taken + part = held)::INT,
           if(given + part = asked, 0, given + part),
           if(raw_id IS NULL OR taken + part = held, 0, taken + part),
           return_id, if(given = 0, 1, part_no + 1), part, raw_id
    FROM (SELECT w.* EXCLUDE (return_id), r.return_id, asked, raw_id, ifnull(quantity, 0) AS held,
                 least(asked - given, quantity - taken) AS part
          FROM walk w
          JOIN returned r
              ON r.customer_name = w.customer_name AND r.sku IS NOT DISTINCT FROM w.sku AND r.n = w.n
          LEFT JOIN sold s
              ON s.customer_name = w.customer_name AND s.sku = w.sku AND s.m = w.m
              AND transaction_date <= return_date)
)
SELECT return_id, part_no, return_date, w.customer_name, w.sku, units::DECIMAL(10, 2) AS units,
       sales_id, transaction_date AS sale_date,
       ((gross_amount * 1000)::HUGEINT * (units * 100)::HUGEINT // (quantity * 100)::HUGEINT
        * 0.001)::DECIMAL(12, 2) AS reversed_revenue
FROM walk w JOIN returned USING (return_id) LEFT JOIN sold ON raw_id = sales_id
