-- Customer dimension of every run date that has both snapshots.
WITH d AS (SELECT DISTINCT run_date FROM user_snapshots INTERSECT SELECT DISTINCT run_date FROM order_snapshots),
o AS (
    SELECT run_date, user_id, count(order_id) AS total_orders,
           count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS lifetime_spend
    FROM order_snapshots GROUP BY run_date, user_id
)
SELECT u.run_date, u.user_id, coalesce(o.total_orders, 0) AS total_orders,
       coalesce(o.completed_orders, 0) AS completed_orders, coalesce(o.lifetime_spend, 0) AS lifetime_spend,
       CASE WHEN coalesce(o.lifetime_spend, 0) >= 200 THEN 'VIP'
            WHEN coalesce(o.lifetime_spend, 0) > 0 THEN 'Active' ELSE 'Inactive' END AS customer_segment
FROM user_snapshots u JOIN d ON u.run_date = d.run_date
LEFT JOIN o ON u.run_date = o.run_date AND u.user_id = o.user_id
