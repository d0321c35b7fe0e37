-- Users of 2026-08-11 by signup month: buyers, VIP users and completed spend.
WITH u AS (
    SELECT user_id, date_trunc('month', CAST(min(signup_date) AS DATE)) AS signup_month
    FROM user_snapshots WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL GROUP BY user_id
),
o AS (
    SELECT user_id, count(*) AS order_rows,
           coalesce(sum(order_amount) FILTER (WHERE upper(order_status) = 'COMPLETED'), 0) AS spend
    FROM order_snapshots WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL GROUP BY user_id
)
SELECT CAST(u.signup_month AS DATE) AS signup_month, count(*) AS users,
       count(*) FILTER (WHERE coalesce(o.order_rows, 0) > 0) AS buyers,
       count(*) FILTER (WHERE coalesce(o.spend, 0) >= 200) AS vip_users,
       sum(coalesce(o.spend, 0)) AS total_spend
FROM u LEFT JOIN o ON u.user_id = o.user_id
GROUP BY 1
