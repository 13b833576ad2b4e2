SELECT DISTINCT i.order_id, shop_id, i.sku_id, user_id, channel, account_type, creator_level,
       original_price, deal_price, priced.quantity, merchant_discount, platform_subsidy, user_pay, pay_time,
       (redeemed_at IS NOT NULL)::TINYINT AS writeoff_status, redeemed_at AS writeoff_time,
       if(redeemed_at IS NULL, 0, user_pay) AS writeoff_gmv,
       (refunded_at IS NOT NULL)::TINYINT AS refund_status, refunded_at AS refund_time,
       if(refunded_at IS NULL, 0, user_pay) AS refund_amount, reason AS refund_reason
FROM order_intake i
JOIN ${order_intake_screen} screened USING (intake_id)
JOIN ${price_orders} priced USING (intake_id)
LEFT JOIN ${first_notices} notices ON notices.order_id = i.order_id
WHERE verdict = 'accepted'
