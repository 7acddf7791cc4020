WITH begun AS (
    SELECT DISTINCT ON (run_id, step) run_id, step, started_at
    FROM etl_log WHERE status = 'started' ORDER BY id
), done AS (
    SELECT DISTINCT ON (run_id, step) run_id, step, id, rows_processed, completed_at
    FROM etl_log WHERE status = 'success' ORDER BY id DESC
)
SELECT ifnull(strftime(started_at, '%Y-%m'), 'none') AS month_key, step,
       count(*) AS attempts, count(id) AS successes,
       ifnull(sum(done.rows_processed), 0)::BIGINT AS rows_processed,
       sum(epoch_us(completed_at) - epoch_us(started_at))::BIGINT AS total_micros,
       max(epoch_us(completed_at) - epoch_us(started_at)) AS max_micros
FROM begun LEFT JOIN done USING (run_id, step)
GROUP BY 1, 2
