SELECT run_id,
       ifnull(last(status ORDER BY id) FILTER (step = 'pipeline'), 'unfinished') AS outcome,
       last(step ORDER BY id) FILTER (step <> 'pipeline') AS last_step,
       last(rows_processed::BIGINT ORDER BY id) FILTER (step = 'extract' AND status = 'success')
           AS rows_extracted,
       last(rows_processed::BIGINT ORDER BY id) FILTER (step = 'transform' AND status = 'success')
           AS rows_cleaned,
       last(rows_processed::BIGINT ORDER BY id) FILTER (step = 'load' AND status = 'success')
           AS rows_loaded,
       min(e.started_at) AS started_at,
       epoch_us(last(completed_at ORDER BY id) FILTER (step = 'pipeline'))
           - epoch_us(min(e.started_at)) AS duration_micros
FROM etl_log e
GROUP BY run_id
