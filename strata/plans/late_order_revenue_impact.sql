-- Orders and revenue that each run date adds to order dates through late-arriving orders.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM order_snapshots)),
f AS (SELECT order_id, min(run_date) AS run_date FROM order_snapshots WHERE order_id IS NOT NULL GROUP BY 1),
late AS (
    SELECT order_id, run_date FROM f JOIN order_snapshots o USING (order_id, run_date) JOIN dates d USING (run_date)
    GROUP BY 1, 2 HAVING min(o.created_at) < CAST(min(d.prev) AS TIMESTAMP)
)
SELECT run_date, CAST(created_at AS DATE) AS order_date, count(DISTINCT order_id) AS late_orders,
       count(*) FILTER (upper(order_status) = 'COMPLETED') AS completed_orders,
       coalesce(sum(order_amount) FILTER (upper(order_status) = 'COMPLETED'), 0) AS added_revenue
FROM order_snapshots JOIN late USING (order_id, run_date) GROUP BY 1, 2
