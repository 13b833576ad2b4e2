SELECT ['<20', '20-49', '50-99', '>=100'][1 + (sku.deal_price >= 20)::INT + (sku.deal_price >= 50)::INT
                                            + (sku.deal_price >= 100)::INT] AS deal_price_band,
       is_activity_sku,
       count(DISTINCT sku_id) AS sku_cnt,
       count(*) AS orders_30d,
       sum(user_pay) AS pay_gmv_30d,
       round(round(decimal_division(sum(writeoff_gmv)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS writeoff_rate_30d,
       round(round(decimal_division(sum(refund_amount)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS refund_rate_amount_30d
FROM ${recent_orders} JOIN sku USING (sku_id)
GROUP BY 1, 2
