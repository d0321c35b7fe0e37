-- Delivery delay of order changes per hour of arrival.
WITH t AS (
    SELECT received_at,
           CASE WHEN regexp_full_match(trim(updated_at), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?')
                THEN try_cast(regexp_replace(trim(updated_at), 'Z$', '') AS TIMESTAMP) END AS uat
    FROM order_feed
),
l AS (SELECT received_at, (epoch_us(received_at) - epoch_us(uat)) / 1e6 AS lag FROM t)
SELECT date_trunc('hour', received_at) AS window_start, count(*) AS rows, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 3600) AS late_rows
FROM l GROUP BY 1
