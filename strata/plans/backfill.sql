-- Daily sales fact of every run date from 2026-08-03 to 2026-08-12 that has both raw snapshots.
WITH d AS (SELECT DISTINCT run_date FROM user_snapshots INTERSECT SELECT DISTINCT run_date FROM order_snapshots)
SELECT run_date, CAST(created_at AS DATE) AS order_date,
       CAST(year(CAST(created_at AS DATE)) AS INTEGER) AS order_year,
       CAST(month(CAST(created_at AS DATE)) AS INTEGER) AS order_month,
       CAST(day(CAST(created_at AS DATE)) AS INTEGER) AS order_day,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (WHERE upper(order_status) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (WHERE upper(order_status) = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS total_revenue,
       coalesce(round(CAST(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED') AS DOUBLE)
                      / count(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 6), 0) AS average_order_value
FROM order_snapshots
WHERE run_date IN (SELECT run_date FROM d) AND run_date BETWEEN DATE '2026-08-03' AND DATE '2026-08-12'
GROUP BY 1, 2
