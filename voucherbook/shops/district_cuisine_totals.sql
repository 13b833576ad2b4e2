WITH placed AS (
    SELECT lower(rtrim(district, ' ')) AS district, lower(rtrim(biz_type, ' ')) AS biz_type,
           lower(rtrim(channel, ' ')) AS channel, shop_id, user_id, user_pay,
           coalesce(writeoff_gmv, 0) AS redeemed, coalesce(refund_amount, 0) AS refunded
    FROM voucher_order JOIN shop USING (shop_id)
)
SELECT district, biz_type, channel, count(*) AS pay_orders,
       count(DISTINCT shop_id) AS shop_cnt, count(DISTINCT user_id) AS buyer_cnt,
       sum(user_pay) AS pay_gmv, sum(redeemed) AS writeoff_gmv, sum(refunded) AS refund_amount,
       writeoff_gmv / nullif(pay_gmv, 0) AS writeoff_rate
FROM placed
GROUP BY CUBE (district, biz_type, channel)
HAVING count(*) > 0
