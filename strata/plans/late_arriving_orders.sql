-- Orders first seen after the snapshot that follows their order time.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM order_snapshots)),
f AS (SELECT order_id, min(run_date) AS first_run_date FROM order_snapshots WHERE order_id IS NOT NULL GROUP BY order_id),
c AS (
    SELECT f.order_id, f.first_run_date, min(o.created_at) AS created_at
    FROM f JOIN order_snapshots o ON o.order_id = f.order_id AND o.run_date = f.first_run_date
    GROUP BY 1, 2
)
SELECT c.order_id, c.created_at, c.first_run_date,
       CAST(date_diff('day', CAST(c.created_at AS DATE), c.first_run_date) AS INTEGER) AS days_late
FROM c JOIN dates d ON d.run_date = c.first_run_date
WHERE d.prev IS NOT NULL AND c.created_at IS NOT NULL AND c.created_at < CAST(d.prev AS TIMESTAMP)
