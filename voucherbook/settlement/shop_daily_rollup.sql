SELECT pay_time::DATE AS stat_date, shop_id,
       sum(user_pay) AS pay_gmv,
       coalesce(sum(writeoff_gmv), 0) AS writeoff_gmv,
       coalesce(sum(refund_amount), 0) AS refund_amount
FROM voucher_order
GROUP BY ALL
