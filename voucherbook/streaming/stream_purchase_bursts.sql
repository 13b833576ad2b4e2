WITH marked AS (
    SELECT *, pay_time > lag(pay_time) OVER (PARTITION BY user_id ORDER BY pay_time, order_id) + INTERVAL 30 MINUTES
               AS after_pause
    FROM voucher_order
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(pay_time) AS burst_start, max(pay_time) AS burst_end,
       first(lower(rtrim(channel, ' ')) ORDER BY pay_time, order_id) AS first_channel,
       count(*) AS pay_orders, sum(user_pay) AS pay_gmv, count(*) FILTER (refund_status = 1) AS refund_orders
FROM (SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY user_id ORDER BY pay_time) AS burst FROM marked)
GROUP BY user_id, burst
HAVING count(*) >= 2
