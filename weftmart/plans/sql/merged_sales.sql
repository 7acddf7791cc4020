SELECT * EXCLUDE (action), NULL::TIMESTAMP AS loaded_at FROM ({upsert_sales})
