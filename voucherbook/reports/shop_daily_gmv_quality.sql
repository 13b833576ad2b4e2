WITH days AS (
    SELECT shop_id, shop_name, pay_time::DATE AS dt,
           sum(user_pay) AS pay_gmv,
           sum(writeoff_gmv) AS writeoff_gmv,
           sum(if(refund_status = 1, refund_amount, 0)) AS refund_amount,
           count(*) AS pay_orders,
           count(*) FILTER (writeoff_status = 1) AS writeoff_orders,
           count(*) FILTER (refund_status = 1) AS refund_orders
    FROM voucher_order JOIN shop USING (shop_id)
    GROUP BY ALL
)
SELECT shop_id, shop_name, dt, pay_gmv, writeoff_gmv, refund_amount,
       pay_gmv - refund_amount AS net_gmv,
       if(pay_gmv = 0, 0, round(decimal_division(writeoff_gmv::DECIMAL(20, 2), pay_gmv, 18), 6)) AS writeoff_rate,
       if(pay_gmv = 0, 0, round(decimal_division(refund_amount::DECIMAL(20, 2), pay_gmv, 18), 6)) AS refund_rate,
       pay_orders, writeoff_orders, refund_orders,
       round(decimal_division((sum(pay_gmv) OVER w)::DECIMAL(20, 2), count(pay_gmv) OVER w, 18), 6) AS pay_gmv_ma7,
       round(decimal_division((sum(writeoff_gmv) OVER w)::DECIMAL(20, 2), count(writeoff_gmv) OVER w, 18), 6)
           AS writeoff_gmv_ma7,
       round(decimal_division((sum(refund_amount) OVER w)::DECIMAL(20, 2), count(refund_amount) OVER w, 18), 6)
           AS refund_amount_ma7,
       round(decimal_division((sum(writeoff_rate) OVER w)::DECIMAL(20, 6), count(writeoff_rate) OVER w, 18), 10)
           AS writeoff_rate_ma7,
       round(decimal_division((sum(refund_rate) OVER w)::DECIMAL(20, 6), count(refund_rate) OVER w, 18), 10)
           AS refund_rate_ma7
FROM days
WINDOW w AS (PARTITION BY shop_id ORDER BY dt ROWS 6 PRECEDING)
