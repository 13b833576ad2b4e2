SELECT DISTINCT intake_id, event_id, payment.order_id, pay_time, event_time,
       (epoch_us(event_time) - epoch_us(pay_time)) // 1000000 AS delay_seconds
FROM order_intake payment
LEFT JOIN voucher_event notice
    ON notice.order_id = payment.order_id AND event_type = 'writeoff'
    AND event_time BETWEEN pay_time AND pay_time + INTERVAL 360 HOURS
WHERE payment.order_id IS NOT NULL AND pay_time IS NOT NULL
