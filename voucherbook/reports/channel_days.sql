SELECT pay_time::DATE AS dt, lower(rtrim(channel, ' ')) AS channel,
       sum(user_pay) AS pay_gmv,
       sum(writeoff_gmv) AS writeoff_gmv,
       count(*) AS pay_orders,
       count(*) FILTER (writeoff_status = 1) AS writeoff_orders
FROM voucher_order
GROUP BY ALL
