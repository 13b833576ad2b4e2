SELECT shop_id,
       CASE WHEN delay >= 16 THEN '16+' WHEN delay >= 8 THEN '8-15' WHEN delay >= 4 THEN '4-7'
            WHEN delay >= 1 THEN '1-3' WHEN delay = 0 THEN '0' WHEN delay < 0 THEN 'negative' ELSE 'none'
       END AS delay_band,
       count(*) AS pay_orders, sum(user_pay) AS pay_gmv, count(refund_time) AS refund_orders,
       count(*) / sum(count(*)) OVER (PARTITION BY shop_id) AS order_share
FROM (SELECT *, writeoff_time::DATE - pay_time::DATE AS delay FROM voucher_order)
GROUP BY 1, 2
