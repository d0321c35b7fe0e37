-- One users row per user id on 2026-08-11 (latest update; ties by email, name, signup), NULL ids kept.
WITH u AS (SELECT user_id, full_name, email, signup_date, updated_at FROM user_snapshots WHERE run_date = DATE '2026-08-11'),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY updated_at DESC NULLS LAST, email ASC NULLS LAST,
                                   full_name ASC NULLS LAST, signup_date ASC NULLS LAST) AS n
      FROM u WHERE user_id IS NOT NULL)
SELECT user_id, full_name, email, signup_date, updated_at FROM r WHERE n = 1
UNION ALL SELECT * FROM u WHERE user_id IS NULL
