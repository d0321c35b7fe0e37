-- The order feed without re-delivered copies: the smallest feed_id of each change.
SELECT feed_id, received_at, op, order_id, user_id, order_status, order_amount, currency, created_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY op, order_id, user_id, order_status, order_amount, currency,
                                   created_at, updated_at ORDER BY feed_id) AS n FROM order_feed)
WHERE n = 1
