-- Customer dimension of 2026-08-11 over deduplicated users and orders.
WITH u AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST,
                   email ASC NULLS LAST, full_name ASC NULLS LAST, signup_date ASC NULLS LAST) AS n
                   FROM user_snapshots WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL) WHERE n = 1
),
o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
                   order_status ASC NULLS LAST, order_amount ASC NULLS LAST, created_at ASC NULLS LAST,
                   user_id ASC NULLS LAST) AS n
                   FROM order_snapshots WHERE run_date = DATE '2026-08-11' AND order_id IS NOT NULL) WHERE n = 1
),
agg AS (
    SELECT user_id, count(order_id) AS total_orders,
           count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS lifetime_spend,
           min(created_at) AS first_order_date, max(created_at) AS most_recent_order_date
    FROM o GROUP BY user_id
)
SELECT u.user_id, lower(u.email) AS email, coalesce(a.total_orders, 0) AS total_orders,
       coalesce(a.completed_orders, 0) AS completed_orders, coalesce(a.lifetime_spend, 0) AS lifetime_spend,
       a.first_order_date, a.most_recent_order_date,
       CASE WHEN coalesce(a.lifetime_spend, 0) >= 200 THEN 'VIP' WHEN coalesce(a.lifetime_spend, 0) > 0 THEN 'Active'
            ELSE 'Inactive' END AS customer_segment
FROM u LEFT JOIN agg a ON u.user_id = a.user_id
