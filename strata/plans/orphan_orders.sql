-- Orders of 2026-08-11 whose buyer has no users row that day.
SELECT order_id, user_id, created_at, order_amount
FROM order_snapshots o
WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM user_snapshots u WHERE u.run_date = DATE '2026-08-11' AND u.user_id = o.user_id)
