SELECT order_id,
       CASE WHEN refund_time >= writeoff_time THEN 'refunded_after_writeoff'
            WHEN refund_time < writeoff_time THEN 'writeoff_after_refund'
            WHEN refund_notices = 0 THEN 'redeemed' ELSE 'refunded' END AS state,
       writeoff_time, refund_time, writeoff_notices, refund_notices
FROM (
    SELECT order_id,
           min(event_time) FILTER (event_type = 'writeoff') AS writeoff_time,
           min(event_time) FILTER (event_type = 'refund') AS refund_time,
           count(DISTINCT event_id) FILTER (event_type = 'writeoff') AS writeoff_notices,
           count(DISTINCT event_id) FILTER (event_type = 'refund') AS refund_notices
    FROM voucher_event
    WHERE order_id IS NOT NULL AND event_time IS NOT NULL AND event_type IN ('writeoff', 'refund')
    GROUP BY order_id
)
