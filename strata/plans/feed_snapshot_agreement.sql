-- Orders whose state after merging the feed disagrees with the next landed snapshot.
WITH t AS (
    SELECT feed_id, lower(trim(op)) AS op, order_id, user_id, order_status, currency, order_amount AS raw_amt,
           created_at AS raw_cat, updated_at AS raw_uat,
           CASE WHEN regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(round(CAST(trim(order_amount) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END AS order_amount,
           CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                THEN try_cast(regexp_replace(trim(created_at), 'Z$', '') AS TIMESTAMP) END AS created_at,
           CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                THEN try_cast(regexp_replace(trim(updated_at), 'Z$', '') AS TIMESTAMP) END AS updated_at
    FROM order_feed
),
c AS (
    SELECT * FROM t
    WHERE order_id IS NOT NULL AND (raw_amt IS NULL OR order_amount IS NOT NULL)
      AND (raw_cat IS NULL OR created_at IS NOT NULL) AND (raw_uat IS NULL OR updated_at IS NOT NULL)
),
w AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC NULLS LAST, feed_id DESC) AS n FROM c)
    WHERE n = 1
),
base AS (SELECT order_id, user_id, order_status, order_amount, currency, created_at, updated_at
         FROM order_snapshots WHERE run_date = DATE '2026-08-12'),
merged AS (
    SELECT * FROM base WHERE order_id NOT IN (SELECT order_id FROM w)
    UNION ALL
    SELECT order_id, user_id, order_status, order_amount, currency, created_at, updated_at FROM w WHERE op <> 'delete'
),
a AS (
    SELECT order_id, list_sort(list(DISTINCT {'v': created_at})) AS c1, list_sort(list(DISTINCT {'v': currency})) AS c2,
           list_sort(list(DISTINCT {'v': order_amount})) AS c3, list_sort(list(DISTINCT {'v': order_status})) AS c4,
           list_sort(list(DISTINCT {'v': user_id})) AS c5
    FROM merged WHERE order_id IS NOT NULL GROUP BY 1
),
b AS (
    SELECT order_id, list_sort(list(DISTINCT {'v': created_at})) AS c1, list_sort(list(DISTINCT {'v': currency})) AS c2,
           list_sort(list(DISTINCT {'v': order_amount})) AS c3, list_sort(list(DISTINCT {'v': order_status})) AS c4,
           list_sort(list(DISTINCT {'v': user_id})) AS c5
    FROM next_order_snapshot WHERE order_id IS NOT NULL GROUP BY 1
),
d AS (
    SELECT coalesce(a.order_id, b.order_id) AS order_id,
           CASE WHEN b.order_id IS NULL THEN 'missing' WHEN a.order_id IS NULL THEN 'unexpected' ELSE 'changed' END AS difference,
           concat_ws(',', CASE WHEN a.c1 <> b.c1 THEN 'created_at' END, CASE WHEN a.c2 <> b.c2 THEN 'currency' END,
                     CASE WHEN a.c3 <> b.c3 THEN 'order_amount' END, CASE WHEN a.c4 <> b.c4 THEN 'order_status' END,
                     CASE WHEN a.c5 <> b.c5 THEN 'user_id' END) AS names
    FROM a FULL JOIN b ON a.order_id = b.order_id
)
SELECT order_id, difference, CASE WHEN difference = 'changed' THEN names END AS differing_columns
FROM d WHERE difference <> 'changed' OR names <> ''
