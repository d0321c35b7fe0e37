-- Rule failures of the 2026-08-11 silver tables.
WITH u AS (SELECT * FROM user_snapshots WHERE run_date = DATE '2026-08-11'),
o AS (SELECT * FROM order_snapshots WHERE run_date = DATE '2026-08-11')
SELECT 'not_null' AS rule, 'users' AS table_name, 'user_id' AS column_name, (SELECT count(*) FROM u WHERE user_id IS NULL) AS failures
UNION ALL SELECT 'not_null', 'orders', 'order_id', (SELECT count(*) FROM o WHERE order_id IS NULL)
UNION ALL SELECT 'not_null', 'orders', 'user_id', (SELECT count(*) FROM o WHERE user_id IS NULL)
UNION ALL SELECT 'not_null', 'orders', 'created_at', (SELECT count(*) FROM o WHERE created_at IS NULL)
UNION ALL SELECT 'unique', 'users', 'user_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM u WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1))
UNION ALL SELECT 'unique', 'orders', 'order_id',
    (SELECT coalesce(sum(n), 0) FROM (SELECT count(*) AS n FROM o WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1))
UNION ALL SELECT 'accepted_values', 'orders', 'order_status',
    (SELECT count(*) FROM o WHERE order_status IS NOT NULL AND upper(order_status) NOT IN ('COMPLETED', 'PENDING', 'CANCELLED'))
UNION ALL SELECT 'relationships', 'orders', 'user_id',
    (SELECT count(*) FROM o WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u WHERE user_id IS NOT NULL))
