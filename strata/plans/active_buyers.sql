-- Distinct buyers of the last 1, 7 and 30 days that end with each order date of run date 2026-08-11.
WITH o AS (SELECT DISTINCT CAST(created_at AS DATE) AS order_date, user_id FROM order_snapshots
           WHERE run_date = DATE '2026-08-11' AND created_at IS NOT NULL)
SELECT d.order_date,
       count(DISTINCT o.user_id) FILTER (WHERE o.order_date = d.order_date) AS buyers_1d,
       count(DISTINCT o.user_id) FILTER (WHERE o.order_date > d.order_date - 7) AS buyers_7d,
       count(DISTINCT o.user_id) AS buyers_30d
FROM (SELECT DISTINCT order_date FROM o) d JOIN o ON o.order_date BETWEEN d.order_date - 29 AND d.order_date
GROUP BY 1
