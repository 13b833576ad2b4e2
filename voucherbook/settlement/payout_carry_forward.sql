WITH RECURSIVE days AS MATERIALIZED (
    SELECT shop_id, stat_date, settlement_amount::DECIMAL(18, 2) AS settlement_amount,
           row_number() OVER (PARTITION BY shop_id ORDER BY stat_date) AS step
    FROM ${settlement_ledger}
), debts (shop_id, step, opening_debt) AS (
    SELECT shop_id, step, 0::DECIMAL(18, 2) FROM days WHERE step = 1
    UNION ALL
    SELECT shop_id, step + 1, greatest(opening_debt - settlement_amount, 0)
    FROM debts JOIN days USING (shop_id, step)
)
SELECT shop_id, stat_date, settlement_amount, opening_debt,
       greatest(settlement_amount - opening_debt, 0) AS payout,
       greatest(opening_debt - settlement_amount, 0) AS closing_debt
FROM days JOIN debts USING (shop_id, step)
