SELECT dt, channel, pay_gmv, pay_orders,
       if(pay_orders = 0, 0, round(decimal_division(pay_gmv::DECIMAL(20, 2), pay_orders, 18), 6)) AS pay_aov,
       writeoff_gmv, writeoff_orders,
       if(writeoff_orders = 0, 0, round(decimal_division(writeoff_gmv::DECIMAL(20, 2), writeoff_orders, 18), 6))
           AS writeoff_aov,
       round(decimal_division((sum(pay_aov) OVER w)::DECIMAL(20, 6), count(pay_aov) OVER w, 18), 10) AS pay_aov_ma7,
       round(decimal_division((sum(writeoff_aov) OVER w)::DECIMAL(20, 6), count(writeoff_aov) OVER w, 18), 10)
           AS writeoff_aov_ma7
FROM ${channel_days}
WINDOW w AS (PARTITION BY channel ORDER BY dt ROWS 6 PRECEDING)
