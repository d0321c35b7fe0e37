-- Each order feed value that does not convert to its type, as received.
WITH t AS (
    SELECT feed_id, order_amount, created_at, updated_at,
           regexp_full_match(trim(order_amount), '[+-]?[0-9]+(\.[0-9]+)?') AS amt_ok,
           regexp_full_match(trim(created_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
             AND try_cast(regexp_replace(trim(created_at), 'Z$', '') AS TIMESTAMP) IS NOT NULL AS cat_ok,
           regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
             AND try_cast(regexp_replace(trim(updated_at), 'Z$', '') AS TIMESTAMP) IS NOT NULL AS uat_ok
    FROM order_feed
)
SELECT feed_id, 'order_amount' AS column_name, order_amount AS raw_value FROM t WHERE order_amount IS NOT NULL AND NOT amt_ok
UNION ALL SELECT feed_id, 'created_at', created_at FROM t WHERE created_at IS NOT NULL AND NOT cat_ok
UNION ALL SELECT feed_id, 'updated_at', updated_at FROM t WHERE updated_at IS NOT NULL AND NOT uat_ok
