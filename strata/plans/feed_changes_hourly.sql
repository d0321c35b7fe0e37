-- Distinct order changes per hour of change time and operation.
WITH d AS (SELECT DISTINCT op, order_id, user_id, order_status, order_amount, currency, created_at, updated_at FROM order_feed),
t AS (
    SELECT op, CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                    THEN try_cast(regexp_replace(trim(updated_at), 'Z$', '') AS TIMESTAMP) END AS uat
    FROM d
)
SELECT date_trunc('hour', uat) AS window_start, lower(trim(op)) AS op, count(*) AS changes
FROM t WHERE uat IS NOT NULL GROUP BY 1, 2
