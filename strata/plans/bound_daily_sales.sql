-- Daily sales fact over the orders table through the fixed column binding.
WITH o AS (
    SELECT o_custkey AS user_id, o_orderkey AS order_id,
           CASE o_orderstatus WHEN 'F' THEN 'COMPLETED' WHEN 'O' THEN 'PENDING' ELSE 'CANCELLED' END AS status,
           CAST((CAST(round(o_totalprice * 100) AS BIGINT) // 4000) * 0.01 AS DECIMAL(18, 2)) AS order_amount,
           CAST(o_orderdate + to_seconds(o_orderkey % 86400) AS DATE) AS order_date
    FROM orders WHERE o_custkey % 50 <> 7
)
SELECT order_date, count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (WHERE status = 'COMPLETED') AS completed_orders,
       count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (WHERE status = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (WHERE status = 'COMPLETED'), 0) AS total_revenue,
       coalesce(CAST(sum(order_amount) FILTER (WHERE status = 'COMPLETED') AS DOUBLE)
                / count(order_amount) FILTER (WHERE status = 'COMPLETED'), 0) AS average_order_value
FROM o GROUP BY order_date
