-- Ranges of ten order ids whose rows differ between neighbouring run dates.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS previous FROM (SELECT DISTINCT run_date FROM order_snapshots)),
copies AS (
  SELECT run_date, order_id - ((order_id % 10) + 10) % 10 AS range_start, order_id, user_id, order_status, order_amount, currency,
         coupon_code, created_at, updated_at, count(*) AS n
  FROM order_snapshots GROUP BY ALL),
sides AS (
  SELECT run_date, 0 AS before, n AS now, * EXCLUDE (run_date, n) FROM copies
  UNION ALL
  SELECT d.run_date, n, 0, c.* EXCLUDE (run_date, n) FROM copies c JOIN dates d ON d.previous = c.run_date),
compared AS (SELECT * EXCLUDE (before, now), sum(before) AS before, sum(now) AS now FROM sides GROUP BY ALL)
SELECT d.previous AS previous_run_date, c.run_date, c.range_start, CAST(sum(before) AS BIGINT) AS previous_rows, CAST(sum(now) AS BIGINT) AS "rows"
FROM compared c JOIN dates d ON d.run_date = c.run_date AND d.previous IS NOT NULL
GROUP BY ALL HAVING bool_or(before <> now)
