-- Rule failures and checked rows for every run date that has both snapshots.
WITH d AS (SELECT DISTINCT run_date FROM user_snapshots INTERSECT SELECT DISTINCT run_date FROM order_snapshots),
u AS (SELECT * FROM user_snapshots WHERE run_date IN (SELECT run_date FROM d)),
o AS (SELECT * FROM order_snapshots WHERE run_date IN (SELECT run_date FROM d)),
ur AS (SELECT run_date, count(*) AS rows FROM u GROUP BY run_date),
orr AS (SELECT run_date, count(*) AS rows FROM o GROUP BY run_date),
uu AS (SELECT run_date, sum(n) AS f FROM (SELECT run_date, count(*) AS n FROM u WHERE user_id IS NOT NULL GROUP BY run_date, user_id HAVING count(*) > 1) GROUP BY run_date),
ou AS (SELECT run_date, sum(n) AS f FROM (SELECT run_date, count(*) AS n FROM o WHERE order_id IS NOT NULL GROUP BY run_date, order_id HAVING count(*) > 1) GROUP BY run_date),
rel AS (SELECT o.run_date, count(*) AS f FROM o WHERE o.user_id IS NOT NULL AND NOT EXISTS (
          SELECT 1 FROM u WHERE u.run_date = o.run_date AND u.user_id = o.user_id) GROUP BY o.run_date)
SELECT ur.run_date, 'not_null' AS rule, 'users' AS table_name, 'user_id' AS column_name,
       (SELECT count(*) FROM u WHERE u.run_date = ur.run_date AND user_id IS NULL) AS failures, ur.rows FROM ur
UNION ALL SELECT run_date, 'not_null', 'orders', 'order_id', (SELECT count(*) FROM o WHERE o.run_date = orr.run_date AND order_id IS NULL), rows FROM orr
UNION ALL SELECT run_date, 'not_null', 'orders', 'user_id', (SELECT count(*) FROM o WHERE o.run_date = orr.run_date AND user_id IS NULL), rows FROM orr
UNION ALL SELECT run_date, 'not_null', 'orders', 'created_at', (SELECT count(*) FROM o WHERE o.run_date = orr.run_date AND created_at IS NULL), rows FROM orr
UNION ALL SELECT ur.run_date, 'unique', 'users', 'user_id', coalesce(uu.f, 0), ur.rows FROM ur LEFT JOIN uu ON uu.run_date = ur.run_date
UNION ALL SELECT orr.run_date, 'unique', 'orders', 'order_id', coalesce(ou.f, 0), orr.rows FROM orr LEFT JOIN ou ON ou.run_date = orr.run_date
UNION ALL SELECT run_date, 'accepted_values', 'orders', 'order_status',
    (SELECT count(*) FROM o WHERE o.run_date = orr.run_date AND order_status IS NOT NULL AND upper(order_status) NOT IN ('COMPLETED', 'PENDING', 'CANCELLED')), rows FROM orr
UNION ALL SELECT orr.run_date, 'relationships', 'orders', 'user_id', coalesce(rel.f, 0), orr.rows FROM orr LEFT JOIN rel ON rel.run_date = orr.run_date
