-- Daily sales fact of 2026-08-11 over deduplicated orders.
WITH o AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST,
                   order_status ASC NULLS LAST, order_amount ASC NULLS LAST, created_at ASC NULLS LAST,
                   user_id ASC NULLS LAST) AS n
                   FROM order_snapshots WHERE run_date = DATE '2026-08-11' AND order_id IS NOT NULL) WHERE n = 1
)
SELECT CAST(created_at AS DATE) AS order_date,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (WHERE upper(order_status) = 'COMPLETED') AS completed_orders,
       count(*) FILTER (WHERE upper(order_status) = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (WHERE upper(order_status) = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS total_revenue,
       coalesce(round(CAST(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED') AS DOUBLE)
                      / count(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 6), 0) AS average_order_value
FROM o GROUP BY 1
