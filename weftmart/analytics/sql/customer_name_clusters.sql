-- uses: dim_customer
WITH RECURSIVE shortened AS (
    SELECT name, i, name[:i - 1] || name[i + 1:] AS rest
    FROM (SELECT customer_name AS name, unnest(generate_series(1, length(customer_name))) AS i
          FROM dim_customer)
), links (a, b) AS (
    SELECT x.name, y.name FROM shortened x JOIN shortened y USING (i, rest)
    UNION
    SELECT unnest([name, rest]), unnest([rest, name])
    FROM shortened JOIN dim_customer ON customer_name = rest
), reached (origin, name) AS (
    SELECT customer_name, customer_name FROM dim_customer
    UNION
    SELECT origin, b FROM reached JOIN links ON a = name
)
SELECT origin AS customer_name,
       first(name ORDER BY total_line_items DESC, name) AS canonical_name,
       count(*) AS cluster_size, ifnull(sum(total_revenue), 0)::DECIMAL(22, 2) AS cluster_revenue
FROM reached JOIN dim_customer c ON c.customer_name = name
GROUP BY origin
