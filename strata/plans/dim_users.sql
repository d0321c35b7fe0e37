-- Customer dimension of run date 2026-08-11.
WITH o AS (
    SELECT user_id,
           count(order_id) AS total_orders,
           count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS lifetime_spend,
           min(created_at) AS first_order_date,
           max(created_at) AS most_recent_order_date
    FROM order_snapshots WHERE run_date = DATE '2026-08-11' GROUP BY user_id
)
SELECT u.user_id, u.full_name, lower(u.email) AS email, u.signup_date, CAST(u.signup_date AS DATE) AS signup_day,
       coalesce(o.total_orders, 0) AS total_orders,
       coalesce(o.completed_orders, 0) AS completed_orders,
       coalesce(o.lifetime_spend, 0) AS lifetime_spend,
       o.first_order_date, o.most_recent_order_date,
       CASE WHEN coalesce(o.lifetime_spend, 0) >= 200 THEN 'VIP'
            WHEN coalesce(o.lifetime_spend, 0) > 0 THEN 'Active'
            ELSE 'Inactive' END AS customer_segment
FROM user_snapshots u LEFT JOIN o ON u.user_id = o.user_id
WHERE u.run_date = DATE '2026-08-11'
