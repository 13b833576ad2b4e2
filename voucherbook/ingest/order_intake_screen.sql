WITH checked AS (
    SELECT intake_id, order_id, count(*) AS copies, CASE
        WHEN order_id IS NULL OR shop_id IS NULL OR sku_id IS NULL OR channel IS NULL OR account_type IS NULL
             OR pay_time IS NULL THEN 'missing_value'
        WHEN length(channel) > 20 OR length(account_type) > 30 THEN 'too_long'
        WHEN shop_id NOT IN (SELECT shop_id FROM shop) THEN 'unknown_shop'
        WHEN sku_id NOT IN (SELECT sku_id FROM sku) THEN 'unknown_sku'
        WHEN intake_id IN (SELECT intake_id FROM ${price_orders} WHERE user_pay IS NULL) THEN 'unpriceable'
        WHEN order_id IN (SELECT order_id FROM voucher_order) THEN 'already_stored' END AS fault
    FROM order_intake
    GROUP BY 1, 2, 4
)
SELECT intake_id, order_id, copies,
       coalesce(fault, if(intake_id = min(intake_id) OVER (PARTITION BY order_id, fault), 'accepted', 'repeated_order'))
           AS verdict
FROM checked
