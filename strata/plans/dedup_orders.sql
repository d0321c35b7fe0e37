-- One orders row per order id on 2026-08-11 (latest update; ties by status, amount, time, buyer), NULL ids kept.
WITH o AS (SELECT order_id, user_id, order_status, order_amount, created_at, updated_at
           FROM order_snapshots WHERE run_date = DATE '2026-08-11'),
r AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, order_status ASC NULLS LAST,
                                   order_amount ASC NULLS LAST, created_at ASC NULLS LAST, user_id ASC NULLS LAST) AS n
      FROM o WHERE order_id IS NOT NULL)
SELECT order_id, user_id, order_status, order_amount, created_at, updated_at FROM r WHERE n = 1
UNION ALL SELECT * FROM o WHERE order_id IS NULL
