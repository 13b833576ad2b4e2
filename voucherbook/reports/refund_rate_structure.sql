WITH days AS (
    SELECT pay_time::DATE AS dt, lower(rtrim(channel, ' ')) AS channel, writeoff_status,
           sum(user_pay) AS pay_gmv,
           sum(if(refund_status = 1, refund_amount, 0)) AS refund_amount,
           count(*) AS pay_orders,
           count(*) FILTER (refund_status = 1) AS refund_orders
    FROM voucher_order
    GROUP BY ALL
)
SELECT dt, channel, if(writeoff_status = 1, 'after_writeoff', 'before_writeoff') AS refund_stage,
       pay_gmv, refund_amount,
       if(pay_gmv = 0, 0, round(decimal_division(refund_amount::DECIMAL(20, 2), pay_gmv, 18), 6)) AS refund_rate,
       pay_orders, refund_orders,
       round(decimal_division((sum(refund_rate) OVER w)::DECIMAL(20, 6), count(refund_rate) OVER w, 18), 10)
           AS refund_rate_ma7
FROM days
WINDOW w AS (PARTITION BY channel, writeoff_status ORDER BY dt ROWS 6 PRECEDING)
