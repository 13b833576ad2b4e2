SELECT pay_time::DATE AS dt, shop_id, count(*) AS messages, sum(quantity)::BIGINT AS units,
       sum(merchant_discount) AS merchant_discount, sum(platform_subsidy) AS platform_subsidy, sum(user_pay)
           AS pay_gmv
FROM ${price_orders}
JOIN (SELECT DISTINCT intake_id, pay_time FROM order_intake) USING (intake_id)
JOIN sku USING (sku_id)
WHERE user_pay IS NOT NULL
GROUP BY 1, 2
