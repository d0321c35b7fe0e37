-- Per buyer id of the 2026-08-11 orders: order rows, completed rows and spend, first and last order time.
SELECT user_id,
       count(order_id) AS total_orders,
       count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
       coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS lifetime_spend,
       min(created_at) AS first_order_date,
       max(created_at) AS most_recent_order_date
FROM order_snapshots
WHERE run_date = DATE '2026-08-11'
GROUP BY user_id
