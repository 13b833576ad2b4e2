SELECT sku_id, shop_id, original_price,
       round(original_price * 0.1, 2) AS platform_subsidy_cap,
       sku.platform_subsidy_cap AS stored_cap,
       sku.platform_subsidy_cap - round(original_price * 0.1, 2) AS cap_excess
FROM sku
