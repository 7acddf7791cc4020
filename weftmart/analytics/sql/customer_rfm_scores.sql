-- uses: dim_customer
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY days_since_last_purchase DESC) - 1) // n)::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_active_days) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // n)::INT AS monetary_score
FROM (SELECT customer_name, days_since_last_purchase, total_active_days,
             ifnull(total_revenue, 0) AS revenue, count(*) OVER () AS n
      FROM dim_customer)
