SELECT shop_id, max(stat_date) AS last_date, count(*) AS ledger_days, sum(writeoff_gmv) AS cum_writeoff_gmv,
       sum(ledger.rebate_amount) AS rebate_total, sum(settlement_amount) AS settlement_total,
       reached_date AS rebate_date
FROM ${settlement_ledger} ledger LEFT JOIN ${agreement_rebate} USING (shop_id)
GROUP BY shop_id, reached_date
