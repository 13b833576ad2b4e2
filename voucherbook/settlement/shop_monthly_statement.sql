SELECT shop_id, date_trunc('month', stat_date)::DATE AS month_start,
       first(opening_debt ORDER BY stat_date) AS opening_debt,
       sum(pay_gmv) AS pay_gmv, sum(writeoff_gmv) AS writeoff_gmv, sum(refund_amount) AS refund_amount,
       sum(commission) AS commission, sum(payment_fee) AS payment_fee, sum(rebate_amount) AS rebate_amount,
       sum(settlement_amount) AS settlement_amount, sum(payout) AS payout,
       last(closing_debt ORDER BY stat_date) AS closing_debt
FROM ${settlement_ledger} JOIN ${payout_carry_forward} USING (shop_id, stat_date, settlement_amount)
GROUP BY 1, 2
