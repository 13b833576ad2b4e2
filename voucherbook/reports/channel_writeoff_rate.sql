SELECT dt, channel, pay_gmv, writeoff_gmv,
       if(pay_gmv = 0, 0, round(decimal_division(writeoff_gmv::DECIMAL(20, 2), pay_gmv, 18), 6)) AS writeoff_rate,
       pay_orders, writeoff_orders,
       round(decimal_division((sum(pay_gmv) OVER w)::DECIMAL(20, 2), count(pay_gmv) OVER w, 18), 6) AS pay_gmv_ma7,
       round(decimal_division((sum(writeoff_gmv) OVER w)::DECIMAL(20, 2), count(writeoff_gmv) OVER w, 18), 6)
           AS writeoff_gmv_ma7,
       round(decimal_division((sum(writeoff_rate) OVER w)::DECIMAL(20, 6), count(writeoff_rate) OVER w, 18), 10)
           AS writeoff_rate_ma7
FROM ${channel_days}
WINDOW w AS (PARTITION BY channel ORDER BY dt ROWS 6 PRECEDING)
