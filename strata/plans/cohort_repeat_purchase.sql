-- Share of each signup cohort that orders again in a later month than its first order.
WITH u AS (
    SELECT user_id, CAST(date_trunc('month', min(signup_date)) AS DATE) AS signup_month
    FROM user_snapshots WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL GROUP BY 1
),
o AS (
    SELECT user_id, count(DISTINCT date_trunc('month', created_at)) AS months
    FROM order_snapshots WHERE run_date = DATE '2026-08-11' AND created_at IS NOT NULL GROUP BY 1
)
SELECT signup_month, count(*) AS users, count(*) FILTER (months > 1) AS repeat_buyers,
       count(*) FILTER (months > 1) / count(*) AS repeat_share
FROM u LEFT JOIN o USING (user_id) GROUP BY 1
