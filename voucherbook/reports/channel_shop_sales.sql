SELECT pay_time::DATE AS dt, lower(rtrim(channel, ' ')) AS channel, shop_id, sum(user_pay) AS shop_pay_gmv
FROM voucher_order
GROUP BY ALL
