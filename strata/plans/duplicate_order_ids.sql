-- Order ids held by more than one row on 2026-08-11: copies and distinct versions.
WITH v AS (
    SELECT order_id, user_id, order_status, order_amount, currency, coupon_code, created_at, updated_at,
           count(*) AS n
    FROM order_snapshots
    WHERE run_date = DATE '2026-08-11' AND order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, sum(n) AS copies, count(*) AS versions FROM v GROUP BY order_id HAVING sum(n) >= 2
