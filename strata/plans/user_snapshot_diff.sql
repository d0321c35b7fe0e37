-- Users added, removed, changed and unchanged between neighbouring users snapshots.
WITH dates AS (SELECT run_date, lag(run_date) OVER (ORDER BY run_date) AS prev FROM (SELECT DISTINCT run_date FROM user_snapshots)),
c AS (
    SELECT run_date, user_id,
           list_sort(list(DISTINCT md5(concat_ws('|', coalesce(full_name, '<null>'), coalesce(email, '<null>'),
                                             coalesce(CAST(signup_date AS VARCHAR), '<null>'))))) AS content
    FROM user_snapshots WHERE user_id IS NOT NULL GROUP BY run_date, user_id
)
SELECT d.prev AS previous_run_date, d.run_date,
       (SELECT count(*) FROM c b WHERE b.run_date = d.run_date
          AND NOT EXISTS (SELECT 1 FROM c a WHERE a.run_date = d.prev AND a.user_id = b.user_id)) AS added,
       (SELECT count(*) FROM c a WHERE a.run_date = d.prev
          AND NOT EXISTS (SELECT 1 FROM c b WHERE b.run_date = d.run_date AND a.user_id = b.user_id)) AS removed,
       (SELECT count(*) FROM c a JOIN c b ON a.user_id = b.user_id
          WHERE a.run_date = d.prev AND b.run_date = d.run_date AND a.content <> b.content) AS changed,
       (SELECT count(*) FROM c a JOIN c b ON a.user_id = b.user_id
          WHERE a.run_date = d.prev AND b.run_date = d.run_date AND a.content = b.content) AS unchanged
FROM dates d WHERE d.prev IS NOT NULL
