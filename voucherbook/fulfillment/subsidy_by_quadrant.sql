WITH totals AS (
    SELECT quadrant, count(DISTINCT shop_id) AS shop_cnt,
           sum(original_price::DECIMAL(24, 2) * quantity) AS list_value,
           sum(deal_price::DECIMAL(24, 2) * quantity) AS deal_value,
           coalesce(sum(merchant_discount), 0) AS merchant_discount,
           coalesce(sum(platform_subsidy), 0) AS platform_subsidy,
           sum(user_pay) AS pay_gmv,
           coalesce(sum(writeoff_gmv), 0) AS writeoff_gmv,
           coalesce(sum(platform_subsidy) FILTER (writeoff_time IS NULL), 0) AS unredeemed_subsidy
    FROM ${recent_orders} JOIN ${current_shop_quadrant} USING (shop_id)
    GROUP BY quadrant
)
SELECT *, writeoff_gmv / nullif(platform_subsidy, 0) AS writeoff_per_subsidy FROM totals
