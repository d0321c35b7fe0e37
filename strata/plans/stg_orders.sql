-- Silver orders of run date 2026-08-11: raw rows with the upper-cased status and the order date.
SELECT order_id, user_id, order_status, order_amount, created_at,
       upper(order_status) AS clean_order_status, CAST(created_at AS DATE) AS order_date
FROM order_snapshots
WHERE run_date = DATE '2026-08-11'
