WITH shops AS MATERIALIZED ${shop_upsert},
deals AS MATERIALIZED (
    WITH shop AS (FROM shops) FROM ${sku_catalog_upsert}
), cells AS MATERIALIZED (
    WITH shop AS (FROM shops) FROM ${traffic_upsert}
), arrivals AS MATERIALIZED (
    WITH shop AS (FROM shops), sku AS (FROM deals) FROM ${order_load}
), loaded AS MATERIALIZED (
    FROM voucher_order UNION ALL BY NAME FROM arrivals
), resolved AS MATERIALIZED (
    WITH voucher_order AS (FROM loaded)
    SELECT shop_id, pay_time, user_pay, outcomes.writeoff_gmv, outcomes.refund_amount
    FROM voucher_order JOIN ${order_event_merge} outcomes USING (order_id)
), new_ledger AS (
    WITH shop AS (FROM shops), voucher_order AS (FROM resolved) FROM ${settlement_ledger}
), report AS (
    WITH shop AS (FROM shops), voucher_order AS (FROM resolved) FROM ${settlement_quality}
), everything AS (
    SELECT shop_id, 1 AS a_shop FROM shops
    UNION ALL BY NAME SELECT shop_id, 1 AS a_deal FROM deals
    UNION ALL BY NAME SELECT shop_id, 1 AS an_order FROM resolved
    UNION ALL BY NAME SELECT shop_id, 1 AS a_cell, exposure FROM cells
    UNION ALL BY NAME FROM new_ledger
    UNION ALL BY NAME SELECT shop_id, settlement_amount AS earlier FROM ${settlement_ledger}
    UNION ALL BY NAME SELECT shop_id, settlement_amount_30d FROM report
)
SELECT shop_id, count(a_shop) > 0 AS in_shop, count(a_deal) AS sku_cnt, count(an_order) AS pay_orders,
       count(a_cell) AS traffic_rows, count(stat_date) AS ledger_days, coalesce(sum(exposure), 0)::BIGINT AS exposure,
       coalesce(sum(pay_gmv), 0) AS pay_gmv, coalesce(sum(writeoff_gmv), 0) AS writeoff_gmv,
       coalesce(sum(refund_amount), 0) AS refund_amount, coalesce(sum(rebate_amount), 0) AS rebate_amount,
       coalesce(sum(settlement_amount), 0) AS settlement_amount,
       coalesce(sum(settlement_amount), 0) - coalesce(sum(earlier), 0) AS settlement_change,
       max(settlement_amount_30d) AS published_settlement_30d
FROM everything
GROUP BY shop_id
