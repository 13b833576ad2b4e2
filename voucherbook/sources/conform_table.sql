SELECT order_id, shop_id, sku_id, user_id, channel, account_type, creator_level,
       NULL::DECIMAL(10, 2) AS original_price, NULL::DECIMAL(10, 2) AS deal_price, quantity,
       0.00 AS merchant_discount, 0.00 AS platform_subsidy, NULL::DECIMAL(10, 2) AS user_pay, pay_time,
       0::TINYINT AS writeoff_status, NULL::TIMESTAMP AS writeoff_time, 0.00 AS writeoff_gmv,
       0::TINYINT AS refund_status, NULL::TIMESTAMP AS refund_time, 0.00 AS refund_amount,
       NULL::VARCHAR AS refund_reason
FROM order_intake
