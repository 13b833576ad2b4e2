WITH deals AS (FROM sku SEMI JOIN shop USING (shop_id)),
sales AS (FROM voucher_order SEMI JOIN shop USING (shop_id) SEMI JOIN deals USING (sku_id)),
visits AS (FROM traffic_daily SEMI JOIN shop USING (shop_id)),
ledger AS (WITH voucher_order AS (FROM sales) FROM ${settlement_ledger})
SELECT 'shop' AS table_name, count(*) AS row_count, 0 AS rejected_rows, count(DISTINCT shop_id) AS shop_cnt,
       NULL::DATE AS first_date, NULL::DATE AS last_date, coalesce(sum(avg_price), 0) AS control_total
FROM shop
UNION ALL
SELECT 'sku', count(*), (SELECT count(*) FROM sku) - count(*), count(DISTINCT shop_id),
       NULL, NULL, coalesce(sum(deal_price), 0)
FROM deals
UNION ALL
SELECT 'voucher_order', count(*), (SELECT count(*) FROM voucher_order) - count(*), count(DISTINCT shop_id),
       min(pay_time)::DATE, max(pay_time)::DATE, coalesce(sum(user_pay), 0)
FROM sales
UNION ALL
SELECT 'traffic_daily', count(*), (SELECT count(*) FROM traffic_daily) - count(*), count(DISTINCT shop_id),
       min(stat_date), max(stat_date), coalesce(sum(exposure), 0)::DECIMAL(28, 2)
FROM visits
UNION ALL
SELECT 'shop_metric', count(*), 0, count(DISTINCT shop_id),
       min(stat_date), max(stat_date), coalesce(sum(settlement_amount), 0)
FROM ledger
