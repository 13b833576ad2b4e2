WITH deals AS (
    SELECT shop_id, sku_id, count(*) AS orders_30d, sum(user_pay) AS pay_gmv_30d,
           coalesce(sum(writeoff_gmv), 0) AS redeemed, coalesce(sum(refund_amount), 0) AS refunded
    FROM ${recent_orders}
    GROUP BY ALL
)
SELECT deals.shop_id,
       (row_number() OVER (PARTITION BY deals.shop_id ORDER BY pay_gmv_30d DESC, sku_id))::INT AS sku_rank,
       sku_id, sku_name, is_activity_sku, orders_30d, pay_gmv_30d,
       pay_gmv_30d / nullif(sum(pay_gmv_30d) OVER (PARTITION BY deals.shop_id), 0) AS shop_share,
       redeemed / nullif(pay_gmv_30d, 0) AS writeoff_rate_30d,
       refunded / nullif(pay_gmv_30d, 0) AS refund_rate_30d
FROM deals LEFT JOIN sku USING (sku_id)
QUALIFY sku_rank <= 3
