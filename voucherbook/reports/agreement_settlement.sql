WITH shops AS (
    SELECT *, round(decimal_division(pay_gmv_30d::DECIMAL(20, 2), nullif(agreement_target, 0), 18), 6) AS attainment
    FROM ${shop_window_totals} JOIN shop USING (shop_id)
), totals AS (
    SELECT has_agreement, count(*) AS shop_cnt, sum(COLUMNS('_30d')),
           round(decimal_division(sum(attainment)::DECIMAL(20, 6), count(attainment), 18), 10) AS mean_attainment
    FROM shops
    GROUP BY has_agreement
)
SELECT has_agreement, shop_cnt, pay_gmv_30d,
       round(round(decimal_division(writeoff_gmv_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS writeoff_rate_30d,
       rebate_amount_30d,
       round(round(decimal_division(rebate_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS rebate_rate_by_gmv,
       settlement_amount_30d,
       round(round(decimal_division(settlement_amount_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS settlement_rate_by_gmv,
       round(round(decimal_division(
           (commission_30d + payment_fee_30d - rebate_amount_30d)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6), 4)
           AS platform_take_rate,
       round(mean_attainment, 4) AS avg_target_attainment
FROM totals
