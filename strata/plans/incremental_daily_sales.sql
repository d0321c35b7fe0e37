-- Daily sales fact of the last run date, with the latest run date that changed each order date.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous FROM (SELECT DISTINCT run_date FROM order_snapshots)),
copies AS (
  SELECT run_date, CAST(created_at AS DATE) AS order_date, order_id, user_id, order_status, order_amount, count(*) AS n
  FROM order_snapshots GROUP BY ALL),
sides AS (
  SELECT run_date, order_date, order_id, user_id, order_status, order_amount, n AS change FROM copies
  UNION ALL
  SELECT d.run_date, order_date, order_id, user_id, order_status, order_amount, -n FROM copies c JOIN dates d ON d.previous = c.run_date),
touched AS (
  SELECT order_date, max(run_date) AS last_touched
  FROM (SELECT run_date, order_date FROM sides GROUP BY run_date, order_date, order_id, user_id, order_status, order_amount
        HAVING sum(change) <> 0)
  GROUP BY 1),
latest AS (
  SELECT *, CAST(created_at AS DATE) AS order_date, upper(order_status) AS status FROM order_snapshots
  WHERE run_date = (SELECT max(run_date) FROM order_snapshots))
SELECT l.order_date, any_value(t.last_touched) AS last_touched,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (WHERE status = 'COMPLETED'), 0) AS total_revenue,
       coalesce(round(CAST(sum(order_amount) FILTER (WHERE status = 'COMPLETED') AS DOUBLE)
                      / count(order_amount) FILTER (WHERE status = 'COMPLETED'), 6), 0) AS average_order_value
FROM latest l JOIN touched t ON l.order_date IS NOT DISTINCT FROM t.order_date
GROUP BY 1
