WITH reasons AS (
    SELECT shop_id, if(writeoff_status = 1, 'after_writeoff', 'before_writeoff') AS refund_stage,
           coalesce(nullif(regexp_replace(trim(lower(refund_reason), ' '), ' +', ' ', 'g'), ''), 'unknown') AS reason,
           count(*) AS refund_orders, coalesce(sum(refund_amount), 0) AS refund_amount
    FROM voucher_order
    WHERE refund_status = 1
    GROUP BY ALL
)
SELECT *, refund_orders / sum(refund_orders) OVER (PARTITION BY shop_id, refund_stage) AS order_share,
       rank() OVER (PARTITION BY shop_id, refund_stage ORDER BY refund_orders DESC) AS reason_rank
FROM reasons
