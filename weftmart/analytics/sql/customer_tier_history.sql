-- uses: stg_sales
WITH standing AS (
    SELECT DISTINCT customer_name, transaction_date AS valid_from,
           sum(ifnull(gross_amount, 0)) OVER (PARTITION BY customer_name ORDER BY transaction_date)
               AS so_far
    FROM stg_sales
), changes AS (
    SELECT *
    FROM (SELECT *, ['Bronze', 'Silver', 'Gold', 'Platinum'][
                     1 + len([t FOR t IN [10000, 50000, 100000] IF so_far >= t])] AS customer_tier
          FROM standing)
    QUALIFY customer_tier IS DISTINCT FROM
            lag(customer_tier) OVER (PARTITION BY customer_name ORDER BY valid_from)
)
SELECT customer_name, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_name ORDER BY valid_from) AS valid_to,
       customer_tier, so_far::DECIMAL(22, 2) AS revenue_at_start, valid_to IS NULL AS is_current
FROM changes
