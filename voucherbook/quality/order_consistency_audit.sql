WITH judged AS (
    SELECT order_id, o.shop_id,
           user_pay <> greatest(0.01, o.deal_price::DECIMAL(24, 2) * quantity
                                      - coalesce(merchant_discount, 0) - coalesce(platform_subsidy, 0))
                                          AS pay_formula,
           if(writeoff_status = 1, writeoff_time IS NULL, writeoff_time IS NOT NULL) AS writeoff_flag,
           if(refund_status = 1, refund_time IS NULL, refund_time IS NOT NULL) AS refund_flag,
           writeoff_time < pay_time OR refund_time < pay_time AS before_payment,
           coalesce(writeoff_gmv, 0) > user_pay OR coalesce(refund_amount, 0) > user_pay AS above_payment,
           sku.shop_id <> o.shop_id AS foreign_sku,
           coalesce(platform_subsidy, 0) > platform_subsidy_cap::DECIMAL(24, 2) * quantity AS above_cap,
           user_id IS NOT NULL AND row_number() OVER (PARTITION BY user_id, sku_id, pay_time ORDER BY order_id) > 1
               AS double_submit
    FROM voucher_order o LEFT JOIN sku USING (sku_id)
)
SELECT order_id, rule, shop_id
FROM (UNPIVOT judged ON COLUMNS(* EXCLUDE (order_id, shop_id)) INTO NAME rule VALUE broken)
WHERE broken
