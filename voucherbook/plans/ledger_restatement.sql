WITH merged AS (
    SELECT shop_id, pay_time, user_pay, outcomes.writeoff_gmv, outcomes.refund_amount
    FROM voucher_order JOIN ${order_event_merge} outcomes USING (order_id)
), restated AS (
    WITH voucher_order AS (FROM merged) FROM ${settlement_ledger}
)
SELECT stat_date, shop_id,
       posted.writeoff_gmv AS old_writeoff_gmv, restated.writeoff_gmv AS new_writeoff_gmv,
       posted.refund_amount AS old_refund_amount, restated.refund_amount AS new_refund_amount,
       posted.rebate_amount AS old_rebate_amount, restated.rebate_amount AS new_rebate_amount,
       posted.settlement_amount AS old_settlement_amount, restated.settlement_amount AS new_settlement_amount,
       new_settlement_amount - old_settlement_amount AS adjustment
FROM ${settlement_ledger} posted JOIN restated USING (stat_date, shop_id)
WHERE old_writeoff_gmv <> new_writeoff_gmv OR old_refund_amount <> new_refund_amount
   OR old_rebate_amount <> new_rebate_amount OR adjustment <> 0
