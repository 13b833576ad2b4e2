WITH corrected AS (
    SELECT order_id,
           (writeoff_time IS NOT NULL)::TINYINT AS writeoff_status,
           if(writeoff_time IS NULL, 0, user_pay) AS writeoff_gmv,
           (refund_time IS NOT NULL)::TINYINT AS refund_status,
           if(refund_time IS NULL, 0, user_pay) AS refund_amount
    FROM voucher_order
    EXCEPT
    SELECT order_id, writeoff_status, writeoff_gmv, refund_status, refund_amount FROM voucher_order
)
SELECT *, ['open', 'redeemed', 'refunded', 'both'][1 + writeoff_status + 2 * refund_status] AS state
FROM corrected
