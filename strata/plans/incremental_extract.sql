-- Orders snapshot of 2026-08-10 with the rows changed in (2026-08-10 02:00, 2026-08-11 02:00] of 2026-08-11 upserted.
WITH prev AS (SELECT * EXCLUDE (run_date) FROM order_snapshots WHERE run_date = DATE '2026-08-10'),
delta AS (SELECT * EXCLUDE (run_date) FROM order_snapshots WHERE run_date = DATE '2026-08-11'
          AND updated_at > TIMESTAMP '2026-08-10 02:00:00' AND updated_at <= TIMESTAMP '2026-08-11 02:00:00')
SELECT * FROM prev WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM delta WHERE order_id IS NOT NULL)
UNION ALL SELECT * FROM delta
