-- Email keys shared by two or more user ids on 2026-08-11.
WITH p AS (
    SELECT DISTINCT lower(trim(email)) AS email_key, user_id
    FROM user_snapshots
    WHERE run_date = DATE '2026-08-11' AND user_id IS NOT NULL AND email IS NOT NULL
)
SELECT email_key, count(*) AS users, list_sort(list(user_id)) AS user_ids FROM p GROUP BY email_key HAVING count(*) >= 2
