-- Rows written to each silver table of run date 2026-08-11.
SELECT 'stg_users' AS table_name, DATE '2026-08-11' AS run_date, count(*) AS rows FROM user_snapshots WHERE run_date = DATE '2026-08-11'
UNION ALL
SELECT 'stg_orders', DATE '2026-08-11', count(*) FROM order_snapshots WHERE run_date = DATE '2026-08-11'
