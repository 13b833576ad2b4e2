WITH units AS (
    SELECT DISTINCT intake_id, order_id, sku_id, original_price, deal_price,
           coalesce(quantity, 1) AS quantity,
           round(deal_price * coalesce(merchant_discount_rate, 0), 2)::DECIMAL(24, 2) AS unit_discount,
           CASE WHEN is_activity_sku = 1 AND pay_time::DATE >= DATE '2025-01-01'
                     AND (pay_time::DATE - DATE '2025-01-01') % 30 < 7
                THEN coalesce(platform_subsidy_cap, 0)
                ELSE greatest(0, least(coalesce(offered_subsidy, 0), coalesce(platform_subsidy_cap, 0)))
           END::DECIMAL(24, 2) AS unit_subsidy
    FROM order_intake JOIN sku USING (sku_id)
    WHERE pay_time IS NOT NULL
), amounts AS (
    SELECT *, unit_discount * quantity AS discount, unit_subsidy * quantity AS subsidy,
           greatest(0.01, (deal_price - unit_discount - unit_subsidy) * quantity) AS charge,
           quantity >= 1 AND greatest(abs(discount), abs(subsidy), charge) < 100000000 AS fits
    FROM units
)
SELECT intake_id, order_id, sku_id, original_price, deal_price, quantity,
       if(fits, discount, NULL) AS merchant_discount,
       if(fits, subsidy, NULL) AS platform_subsidy,
       if(fits, charge, NULL) AS user_pay
FROM amounts
