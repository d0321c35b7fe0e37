-- Rows, distinct ids and NULL ids of every landed snapshot.
SELECT 'users' AS table_name, run_date, count(*) AS rows, count(DISTINCT user_id) AS distinct_ids,
       count(*) FILTER (WHERE user_id IS NULL) AS null_ids
FROM user_snapshots GROUP BY run_date
UNION ALL
SELECT 'orders', run_date, count(*), count(DISTINCT order_id), count(*) FILTER (WHERE order_id IS NULL)
FROM order_snapshots GROUP BY run_date
