-- VIP users rows of run date 2026-08-11 with their lower-cased email and completed spend.
WITH s AS (
    SELECT user_id, sum(order_amount) AS spend
    FROM order_snapshots
    WHERE run_date = DATE '2026-08-11' AND upper(order_status) = 'COMPLETED'
    GROUP BY user_id
)
SELECT u.user_id, lower(u.email) AS email, coalesce(s.spend, 0) AS lifetime_spend
FROM user_snapshots u LEFT JOIN s ON u.user_id = s.user_id
WHERE u.run_date = DATE '2026-08-11' AND u.user_id IS NOT NULL AND coalesce(s.spend, 0) >= 200
