-- Share of buyers not returned after so many days, with buyers who have not returned counted while watched.
WITH o AS (SELECT DISTINCT user_id, CAST(created_at AS DATE) AS d FROM order_snapshots
           WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT user_id, d, row_number() OVER (PARTITION BY user_id ORDER BY d) AS i, lead(d) OVER (PARTITION BY user_id ORDER BY d) AS again FROM o),
b AS (SELECT coalesce(again, (SELECT max(d) FROM o)) - d AS days, again IS NOT NULL AS returned FROM n WHERE i = 1),
r AS (SELECT days, count(*) AS returned FROM b WHERE returned GROUP BY 1),
s AS (SELECT CAST(days AS INTEGER) AS days, (SELECT count(*) FROM b WHERE b.days >= r.days) AS at_risk, returned FROM r)
SELECT days, at_risk, returned, product(1 - returned / at_risk) OVER (ORDER BY days) AS share_not_returned FROM s
