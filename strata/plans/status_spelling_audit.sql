-- Raw status spellings per run date with their cleaned value.
SELECT run_date, order_status, upper(order_status) AS clean_status, count(*) AS rows,
       coalesce(upper(order_status) IN ('COMPLETED', 'PENDING', 'CANCELLED'), false) AS recognized
FROM order_snapshots
GROUP BY run_date, order_status
