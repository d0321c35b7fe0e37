-- Every order with its buyer's email and country as they stood when it was placed, or else as first known.
WITH o AS (SELECT row_number() OVER () AS n, * FROM order_snapshots WHERE run_date = DATE '2026-08-12'),
u AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY run_date, user_id ORDER BY updated_at DESC NULLS LAST, email NULLS LAST, country_code NULLS LAST) AS k
        FROM user_snapshots WHERE user_id IS NOT NULL)
    WHERE k = 1
),
m AS (
    SELECT o.n, u.run_date, u.email, u.country_code, row_number() OVER (
        PARTITION BY o.n ORDER BY u.run_date <= CAST(o.created_at AS DATE) DESC,
        CASE WHEN u.run_date <= CAST(o.created_at AS DATE) THEN -epoch(u.run_date) ELSE epoch(u.run_date) END) AS k
    FROM o JOIN u ON o.user_id = u.user_id WHERE o.created_at IS NOT NULL
)
SELECT o.order_id, o.user_id, o.created_at, o.order_amount, m.run_date AS buyer_run_date, m.email AS buyer_email, m.country_code AS buyer_country
FROM o LEFT JOIN m ON m.n = o.n AND m.k = 1
