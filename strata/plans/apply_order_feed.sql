-- Orders snapshot of 2026-08-12 with every convertible feed change applied; the latest change of an order wins.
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
         FROM order_snapshots WHERE run_date = DATE '2026-08-12')
SELECT * FROM base WHERE order_id IS NULL OR order_id NOT IN (SELECT order_id FROM w)
UNION ALL
SELECT order_id, user_id, order_status, order_amount, currency, created_at, updated_at FROM w WHERE op <> 'delete'
