SELECT order_id,
       if(redeems, 1, writeoff_status)::TINYINT AS writeoff_status,
       coalesce(writeoff_time, redeemed_at) AS writeoff_time,
       if(redeems, user_pay, writeoff_gmv) AS writeoff_gmv,
       if(refunds, 1, refund_status)::TINYINT AS refund_status,
       coalesce(refund_time, refunded_at) AS refund_time,
       if(refunds, user_pay, refund_amount) AS refund_amount,
       if(refunds, reason, refund_reason) AS refund_reason,
       redeems OR refunds AS changed
FROM (
    SELECT *, writeoff_time IS NULL AND redeemed_at IS NOT NULL AS redeems,
           refund_time IS NULL AND refunded_at IS NOT NULL AS refunds
    FROM voucher_order LEFT JOIN ${first_notices} USING (order_id)
)
