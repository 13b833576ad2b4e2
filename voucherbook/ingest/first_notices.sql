SELECT order_id,
       min(event_time) FILTER (event_type = 'writeoff') AS redeemed_at,
       min(event_time) FILTER (event_type = 'refund') AS refunded_at,
       left(first(refund_reason ORDER BY event_time, event_id) FILTER (event_type = 'refund'), 255) AS reason
FROM voucher_event
WHERE event_time IS NOT NULL
GROUP BY order_id
