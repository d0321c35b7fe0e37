-- Dimension rows per spend segment for every run date that has both snapshots.
WITH d AS (SELECT DISTINCT run_date FROM user_snapshots INTERSECT SELECT DISTINCT run_date FROM order_snapshots),
o AS (
    SELECT run_date, user_id, sum(order_amount) AS spend
    FROM order_snapshots WHERE upper(order_status) = 'COMPLETED' GROUP BY run_date, user_id
)
SELECT u.run_date,
       CASE WHEN coalesce(o.spend, 0) >= 200 THEN 'VIP' WHEN coalesce(o.spend, 0) > 0 THEN 'Active'
            ELSE 'Inactive' END AS customer_segment,
       count(*) AS users
FROM user_snapshots u JOIN d ON u.run_date = d.run_date
LEFT JOIN o ON u.run_date = o.run_date AND u.user_id = o.user_id
GROUP BY 1, 2
