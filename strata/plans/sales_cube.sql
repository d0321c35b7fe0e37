-- Completed orders, buyers and revenue by month, buyer country and segment, with every subtotal.
WITH o AS (
    SELECT user_id, CAST(date_trunc('month', created_at) AS DATE) AS order_month, order_amount
    FROM order_snapshots WHERE run_date = DATE '2026-08-11' AND upper(order_status) = 'COMPLETED'
),
spend AS (SELECT user_id, coalesce(sum(order_amount), 0) AS spend FROM o GROUP BY 1),
u AS (
    SELECT user_id, country FROM (
        SELECT user_id, country, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, country NULLS LAST) AS n
        FROM (SELECT *, translate(country_code, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS country
              FROM user_snapshots WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL))
    WHERE n = 1
),
r AS (
    SELECT o.user_id, order_month, country, order_amount,
           CASE WHEN u.user_id IS NULL THEN NULL WHEN spend >= 200 THEN 'VIP' WHEN spend > 0 THEN 'Active' ELSE 'Inactive' END AS segment
    FROM o LEFT JOIN u ON o.user_id = u.user_id LEFT JOIN spend ON o.user_id = spend.user_id
)
SELECT order_month, country, segment, grouping(order_month) = 1 AS all_months, grouping(country) = 1 AS all_countries,
       grouping(segment) = 1 AS all_segments, count(*) AS completed_orders, count(DISTINCT user_id) AS buyers,
       coalesce(sum(order_amount), 0) AS revenue
FROM r GROUP BY CUBE (order_month, country, segment)
