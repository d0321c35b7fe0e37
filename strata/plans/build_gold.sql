-- Rows written to each gold table of run date 2026-08-11.
SELECT 'dim_users' AS table_name, DATE '2026-08-11' AS run_date, count(*) AS rows FROM user_snapshots WHERE run_date = DATE '2026-08-11'
UNION ALL
SELECT 'fct_daily_sales', DATE '2026-08-11', count(DISTINCT CAST(created_at AS DATE)) + max(CASE WHEN created_at IS NULL THEN 1 ELSE 0 END)
FROM order_snapshots WHERE run_date = DATE '2026-08-11'
