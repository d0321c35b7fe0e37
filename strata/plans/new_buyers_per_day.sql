-- Known users of 2026-08-11 counted on the date of their first order.
WITH f AS (
    SELECT user_id, min(created_at) AS first_at
    FROM order_snapshots
    WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY user_id
)
SELECT CAST(first_at AS DATE) AS order_date, count(*) AS new_buyers
FROM f
WHERE user_id IN (SELECT user_id FROM user_snapshots WHERE run_date = DATE '2026-08-11')
GROUP BY 1
