-- Orders held by one orders snapshot and missing from the next.
WITH dates AS (SELECT run_date, lead(run_date) OVER (ORDER BY run_date) AS nxt FROM (SELECT DISTINCT run_date FROM order_snapshots)),
ids AS (SELECT DISTINCT run_date, order_id FROM order_snapshots WHERE order_id IS NOT NULL)
SELECT i.order_id, i.run_date AS last_run_date, d.nxt AS gone_run_date
FROM ids i JOIN dates d ON i.run_date = d.run_date
WHERE d.nxt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM ids j WHERE j.run_date = d.nxt AND j.order_id = i.order_id)
