-- User ids linked through shared email keys in any users snapshot; cluster id is the smallest id.
WITH RECURSIVE e AS (
    SELECT DISTINCT user_id, lower(trim(email)) AS k FROM user_snapshots WHERE user_id IS NOT NULL AND email IS NOT NULL
),
pairs AS (SELECT DISTINCT a.user_id AS a, b.user_id AS b FROM e a JOIN e b ON a.k = b.k),
reach(a, b) AS (
    SELECT user_id, user_id FROM (SELECT DISTINCT user_id FROM user_snapshots WHERE user_id IS NOT NULL)
    UNION
    SELECT r.a, p.b FROM reach r JOIN pairs p ON r.b = p.a
)
SELECT a AS user_id, min(b) AS cluster_id, count(DISTINCT b) AS cluster_size FROM reach GROUP BY a
