-- Customer dimension over the customer and orders tables through the fixed column binding.
WITH o AS (
    SELECT o_custkey AS user_id, o_orderkey AS order_id,
           CASE o_orderstatus WHEN 'F' THEN 'Completed' WHEN 'O' THEN 'pending' ELSE 'CANCELLED' END AS order_status,
           CAST((CAST(round(o_totalprice * 100) AS BIGINT) // 4000) * 0.01 AS DECIMAL(18, 2)) AS order_amount,
           o_orderdate + to_seconds(o_orderkey % 86400) AS created_at
    FROM orders WHERE o_custkey % 50 <> 7
),
a AS (
    SELECT user_id, count(order_id) AS total_orders,
           count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS lifetime_spend,
           min(created_at) AS first_order_date, max(created_at) AS most_recent_order_date
    FROM o GROUP BY user_id
)
SELECT c.c_custkey AS user_id, coalesce(a.total_orders, 0) AS total_orders,
       coalesce(a.completed_orders, 0) AS completed_orders, coalesce(a.lifetime_spend, 0) AS lifetime_spend,
       a.first_order_date, a.most_recent_order_date,
       CASE WHEN coalesce(a.lifetime_spend, 0) >= 200 THEN 'VIP' WHEN coalesce(a.lifetime_spend, 0) > 0 THEN 'Active'
            ELSE 'Inactive' END AS customer_segment
FROM customer c LEFT JOIN a ON c.c_custkey = a.user_id
