-- Order feed rows whose amount and timestamps all convert, typed.
WITH t AS (
    SELECT *,
           CASE WHEN regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?')
                THEN CAST(round(CAST(trim(order_amount) AS DECIMAL(38, 18)), 2) AS DECIMAL(18, 2)) END AS amt,
           CASE WHEN regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                THEN try_cast(regexp_replace(trim(created_at), 'Z$', '') AS TIMESTAMP) END AS cat,
           CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                THEN try_cast(regexp_replace(trim(updated_at), 'Z$', '') AS TIMESTAMP) END AS uat
    FROM order_feed
)
SELECT feed_id, received_at, lower(trim(op)) AS op, order_id, user_id, order_status, amt AS order_amount, currency,
       cat AS created_at, uat AS updated_at
FROM t
WHERE (order_amount IS NULL OR amt IS NOT NULL) AND (created_at IS NULL OR cat IS NOT NULL)
  AND (updated_at IS NULL OR uat IS NOT NULL)
