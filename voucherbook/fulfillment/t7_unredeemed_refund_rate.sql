WITH judged AS (
    SELECT *, pay_time::DATE AS dt,
           refund_time::DATE - dt BETWEEN 0 AND 7 AND (writeoff_time <= refund_time) IS NOT TRUE AS qualifies
    FROM voucher_order
)
SELECT dt, lower(rtrim(channel, ' ')) AS channel, count(*) AS pay_orders, sum(user_pay) AS pay_gmv,
       count(*) FILTER (qualifies) AS t7_orders,
       coalesce(sum(refund_amount) FILTER (qualifies), 0) AS t7_refund_amount,
       t7_orders / pay_orders AS t7_order_rate,
       t7_refund_amount / nullif(pay_gmv, 0) AS t7_amount_rate,
       max(dt) OVER () - dt >= 7 AS is_mature
FROM judged
GROUP BY 1, 2
