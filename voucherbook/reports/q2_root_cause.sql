WITH shops AS (
    SELECT shop_id, sum(user_pay) AS pay_gmv_30d,
           round(decimal_division(sum(writeoff_gmv)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6)
               AS writeoff_rate_30d,
           round(round(decimal_division(sum(refund_amount)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
               AS refund_rate_amount_30d,
           count(*) AS orders_30d,
           count(*) FILTER (writeoff_time IS NULL) AS unwriteoff_orders_30d,
           round(decimal_division(unwriteoff_orders_30d::DECIMAL(20, 2), nullif(orders_30d, 0), 18), 4)
               AS unwriteoff_rate_orders,
           round(round(decimal_division(
               sum(writeoff_time::DATE - pay_time::DATE)::DECIMAL(20, 2), count(writeoff_time), 18), 4), 2)
               AS avg_writeoff_days,
           count(refund_time) AS refund_orders_30d,
           round(decimal_division(refund_orders_30d::DECIMAL(20, 2), nullif(orders_30d, 0), 18), 4)
               AS refund_rate_orders
    FROM ${recent_orders}
    GROUP BY shop_id
)
SELECT shop_id, shop_name, district, biz_type, is_chain, has_agreement,
       shops.* EXCLUDE (shop_id) REPLACE (round(writeoff_rate_30d, 4) AS writeoff_rate_30d)
FROM shops JOIN shop USING (shop_id)
WHERE shops.pay_gmv_30d >= (SELECT median(pay_gmv_30d::DECIMAL(24, 3)) FROM shops)
  AND (shops.writeoff_rate_30d >= (SELECT median(writeoff_rate_30d::DECIMAL(24, 7)) FROM shops)) IS NOT TRUE
