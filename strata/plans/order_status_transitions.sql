-- Orders whose trimmed, upper-cased status changed between neighbouring orders snapshots.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM order_snapshots)),
r AS (
    SELECT run_date, order_id,
           upper(regexp_replace(order_status, '^[ \xA0]+|[ \xA0]+$', '', 'g')) AS status,
           row_number() OVER (PARTITION BY run_date, order_id
                              ORDER BY updated_at DESC NULLS LAST, order_status ASC NULLS LAST) AS n
    FROM order_snapshots WHERE order_id IS NOT NULL
),
s AS (SELECT run_date, order_id, status FROM r WHERE n = 1)
SELECT d.prev AS previous_run_date, d.run_date, a.status AS from_status, b.status AS to_status, count(*) AS orders
FROM dates d JOIN s a ON a.run_date = d.prev JOIN s b ON b.run_date = d.run_date AND b.order_id = a.order_id
WHERE a.status IS DISTINCT FROM b.status
GROUP BY 1, 2, 3, 4
