-- Orders of run date 2026-08-11 rolled up to calendar months.
SELECT CAST(year(created_at) AS INTEGER) AS order_year, CAST(month(created_at) AS INTEGER) AS order_month,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
       coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS total_revenue
FROM order_snapshots
WHERE run_date = DATE '2026-08-11'
GROUP BY 1, 2
