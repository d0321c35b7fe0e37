-- Changes of each day's completed rows and revenue from one orders run date to the next.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM order_snapshots)),
daily AS (
    SELECT run_date, CAST(created_at AS DATE) AS order_date,
           count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS revenue
    FROM order_snapshots WHERE created_at IS NOT NULL GROUP BY 1, 2
),
keys AS (
    SELECT d.run_date, d.prev, x.order_date FROM dates d JOIN daily x ON x.run_date = d.run_date WHERE d.prev IS NOT NULL
    UNION
    SELECT d.run_date, d.prev, x.order_date FROM dates d JOIN daily x ON x.run_date = d.prev
)
SELECT k.run_date, k.prev AS previous_run_date, k.order_date,
       coalesce(p.completed, 0) AS previous_completed, coalesce(c.completed, 0) AS completed,
       coalesce(p.revenue, 0) AS previous_revenue, coalesce(c.revenue, 0) AS revenue,
       coalesce(c.revenue, 0) - coalesce(p.revenue, 0) AS revenue_change
FROM keys k
LEFT JOIN daily c ON c.run_date = k.run_date AND c.order_date = k.order_date
LEFT JOIN daily p ON p.run_date = k.prev AND p.order_date = k.order_date
WHERE coalesce(p.completed, 0) <> coalesce(c.completed, 0) OR coalesce(p.revenue, 0) <> coalesce(c.revenue, 0)
