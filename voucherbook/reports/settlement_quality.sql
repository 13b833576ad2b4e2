SELECT shop_id, shop_name, district, biz_type, is_chain, has_agreement, pay_gmv_30d, writeoff_gmv_30d,
       round(round(decimal_division(writeoff_gmv_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS writeoff_rate_30d,
       refund_amount_30d,
       round(round(decimal_division(refund_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS refund_rate_amount_30d,
       commission_30d, payment_fee_30d, rebate_amount_30d, settlement_amount_30d,
       round(round(decimal_division(commission_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS commission_rate,
       round(round(decimal_division(payment_fee_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4) AS fee_rate,
       round(round(decimal_division(rebate_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS rebate_rate,
       round(round(decimal_division(settlement_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS settlement_rate,
       round(round(decimal_division(
           (commission_30d + payment_fee_30d - rebate_amount_30d)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS platform_take_rate
FROM ${shop_window_totals} JOIN shop USING (shop_id)
