-- Users moving between spend segments from 2026-08-10 to 2026-08-11.
WITH s AS (
    SELECT run_date, user_id, sum(order_amount) AS spend
    FROM order_snapshots WHERE upper(order_status) = 'COMPLETED' GROUP BY run_date, user_id
),
seg AS (
    SELECT DISTINCT u.run_date, u.user_id,
           CASE WHEN coalesce(s.spend, 0) >= 200 THEN 'VIP' WHEN coalesce(s.spend, 0) > 0 THEN 'Active'
                ELSE 'Inactive' END AS segment
    FROM user_snapshots u LEFT JOIN s ON u.run_date = s.run_date AND u.user_id = s.user_id
    WHERE u.user_id IS NOT NULL AND u.run_date IN (DATE '2026-08-10', DATE '2026-08-11')
),
a AS (SELECT user_id, segment FROM seg WHERE run_date = DATE '2026-08-10'),
b AS (SELECT user_id, segment FROM seg WHERE run_date = DATE '2026-08-11')
SELECT coalesce(a.segment, 'Absent') AS from_segment, coalesce(b.segment, 'Absent') AS to_segment,
       count(DISTINCT coalesce(a.user_id, b.user_id)) AS users
FROM a FULL JOIN b ON a.user_id = b.user_id
GROUP BY 1, 2
