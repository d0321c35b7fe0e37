-- Run dates whose users and orders both landed successfully, with the latest landings and the gold row counts.
WITH s AS (
    SELECT run_date, max(landing_id) FILTER (WHERE table_name = 'users') AS u,
           max(landing_id) FILTER (WHERE table_name = 'orders') AS o
    FROM landings WHERE status = 'success' GROUP BY run_date
)
SELECT s.run_date, s.u AS users_landing_id, s.o AS orders_landing_id,
       (SELECT count(*) FROM user_snapshots x WHERE x.run_date = s.run_date) AS dim_users_rows,
       (SELECT count(DISTINCT CAST(created_at AS DATE)) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END)
        FROM order_snapshots y WHERE y.run_date = s.run_date) AS fct_daily_sales_rows
FROM s WHERE s.u IS NOT NULL AND s.o IS NOT NULL
