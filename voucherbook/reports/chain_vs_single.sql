WITH totals AS (
    SELECT is_chain, count(*) AS shop_cnt, sum(COLUMNS('_30d'))
    FROM ${shop_window_totals} JOIN shop USING (shop_id)
    GROUP BY is_chain
)
SELECT is_chain, shop_cnt, pay_gmv_30d,
       round(round(decimal_division(writeoff_gmv_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS writeoff_rate_30d,
       round(round(decimal_division(refund_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS refund_rate_amount_30d,
       round(round(decimal_division(settlement_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS settlement_rate_by_gmv,
       round(round(decimal_division(
           (commission_30d + payment_fee_30d - rebate_amount_30d)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS platform_take_rate
FROM totals
