WITH days AS ${platform_fees},
rebates AS (
    SELECT DISTINCT ON (shop_id) shop_id, stat_date, redeemed * 0.025 * agreement_rebate_rate AS rebate
    FROM (SELECT *, sum(writeoff_gmv) OVER (PARTITION BY shop_id ORDER BY stat_date) AS redeemed FROM days)
    JOIN shop USING (shop_id)
    WHERE has_agreement = 1 AND agreement_target <> 0 AND redeemed >= agreement_target
    ORDER BY shop_id, stat_date
)
SELECT stat_date, shop_id, pay_gmv, writeoff_gmv, refund_amount,
       round(days.commission, 2) AS commission,
       round(days.payment_fee, 2) AS payment_fee,
       round(coalesce(rebate, 0), 2) AS rebate_amount,
       round(writeoff_gmv * 0.969 - refund_amount + coalesce(rebate, 0), 2) AS settlement_amount,
       try_cast(if(pay_gmv > 0, round(decimal_division(writeoff_gmv::DECIMAL(20, 2), nullif(pay_gmv, 0), 18), 4), 0)
           AS DECIMAL(5, 4)) AS writeoff_rate,
       try_cast(if(pay_gmv > 0, round(decimal_division(refund_amount::DECIMAL(20, 2), nullif(pay_gmv, 0), 18), 4), 0)
           AS DECIMAL(5, 4)) AS refund_rate
FROM days LEFT JOIN rebates USING (shop_id, stat_date)
