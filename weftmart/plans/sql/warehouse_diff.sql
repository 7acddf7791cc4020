SELECT model, row_key,
       if(a.n_rows IS NULL, 'added', if(b.n_rows IS NULL, 'removed', 'changed')) AS change,
       string_agg(name, ',' ORDER BY name) FILTER (a.n_rows + b.n_rows > 0) AS changed_columns,
       ifnull(a.n_rows, 0) AS old_rows, ifnull(b.n_rows, 0) AS new_rows,
       ifnull(a.revenue, 0)::DECIMAL(22, 2) AS old_revenue,
       ifnull(b.revenue, 0)::DECIMAL(22, 2) AS new_revenue
FROM ({compared_values}) a FULL JOIN ({compared_values_after_merge}) b USING (model, row_key, name)
WHERE a.multiset IS DISTINCT FROM b.multiset
GROUP BY ALL
