-- Landing attempts, failures and success times per run date and table, and whether both tables landed.
WITH c AS (
    SELECT run_date, table_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'failed') AS failures,
           min(landed_at) FILTER (WHERE status = 'success') AS first_success_at,
           max(landed_at) FILTER (WHERE status = 'success') AS last_success_at
    FROM landings GROUP BY run_date, table_name
)
SELECT c.*, (SELECT count(DISTINCT table_name) FROM landings l
             WHERE l.run_date = c.run_date AND l.status = 'success' AND l.table_name IN ('users', 'orders')) = 2 AS ready
FROM c
