-- Daily sales fact of one run date split by currency.
WITH s AS (
    SELECT CAST(created_at AS DATE) AS order_date,
           translate(currency, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS currency,
           order_id, user_id, upper(order_status) AS s, order_amount
    FROM order_snapshots WHERE run_date = DATE '2026-08-11'
)
SELECT order_date, currency, count(DISTINCT order_id) AS total_orders, count(DISTINCT user_id) AS unique_buyers,
       count(*) FILTER (s = 'COMPLETED') AS completed_orders, count(*) FILTER (s = 'CANCELLED') AS cancelled_orders,
       count(*) FILTER (s = 'PENDING') AS pending_orders,
       coalesce(sum(order_amount) FILTER (s = 'COMPLETED'), 0) AS total_revenue,
       coalesce(round(CAST(sum(order_amount) FILTER (s = 'COMPLETED') AS DOUBLE)
                      / nullif(count(order_amount) FILTER (s = 'COMPLETED'), 0), 6), 0) AS average_order_value
FROM s GROUP BY 1, 2
