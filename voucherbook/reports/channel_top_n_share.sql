SELECT dt, channel,
       count(*) AS shop_cnt,
       list_sum(max(shop_pay_gmv, 10)) AS top_n_gmv,
       sum(shop_pay_gmv) AS channel_pay_gmv,
       if(channel_pay_gmv = 0, 0, round(decimal_division(top_n_gmv::DECIMAL(20, 2), channel_pay_gmv, 18), 6))
           AS top_n_share
FROM ${channel_shop_sales}
GROUP BY dt, channel
