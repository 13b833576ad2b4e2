WITH days AS (
    SELECT *, sum(writeoff_gmv) OVER (PARTITION BY shop_id ORDER BY stat_date) AS redeemed
    FROM ${shop_daily_rollup}
)
SELECT shop_id, agreement_target,
       coalesce(sum(writeoff_gmv), 0) AS total_writeoff_gmv,
       min(stat_date) FILTER (redeemed >= agreement_target) AS reached_date,
       first(redeemed ORDER BY stat_date) FILTER (redeemed >= agreement_target) AS gmv_at_reach,
       coalesce(round(gmv_at_reach * 0.025 * agreement_rebate_rate, 2), 0) AS rebate_amount,
       if(reached_date IS NULL, agreement_target - total_writeoff_gmv, 0) AS remaining_gmv
FROM shop LEFT JOIN days USING (shop_id)
WHERE has_agreement = 1 AND agreement_target <> 0
GROUP BY shop_id, agreement_target, agreement_rebate_rate
