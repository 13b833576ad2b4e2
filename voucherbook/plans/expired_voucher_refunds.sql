WITH expired AS (
    SELECT order_id, (pay_time::DATE + 16)::TIMESTAMP AS expiry,
           NOT EXISTS (
               FROM voucher_event e
               WHERE e.order_id = o.order_id AND event_time IS NOT NULL AND event_type IN ('writeoff', 'refund')
           ) AS refunds
    FROM voucher_order o
    WHERE writeoff_time IS NULL AND refund_time IS NULL
      AND coalesce(writeoff_status, 0) <> 1 AND coalesce(refund_status, 0) <> 1
      AND coalesce(writeoff_gmv, 0) <= 0 AND coalesce(refund_amount, 0) <= 0
      AND pay_time::DATE + 16 <= (SELECT max(pay_time)::DATE FROM voucher_order)
), afterwards AS (
    SELECT * REPLACE (
        if(refunds, 1, refund_status)::TINYINT AS refund_status, if(refunds, expiry, refund_time) AS refund_time,
        if(refunds, user_pay, refund_amount) AS refund_amount, if(refunds, '未到店自动退款', refund_reason) AS refund_reason
    )
    FROM voucher_order LEFT JOIN expired USING (order_id)
), ledger AS (
    WITH voucher_order AS (FROM afterwards) FROM ${settlement_ledger}
)
SELECT order_id, o.shop_id, stat_date AS pay_date, if(refunds, 'refunded', 'held') AS action,
       refund_status, refund_time, o.refund_amount, refund_reason, settlement_amount AS day_settlement
FROM afterwards o JOIN ledger ON ledger.shop_id = o.shop_id AND stat_date = pay_time::DATE
WHERE expiry IS NOT NULL
