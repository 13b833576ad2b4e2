SELECT 'shop_daily_gmv_quality' AS report, count(*) AS row_count, coalesce(sum(pay_gmv), 0) AS pay_gmv_total
FROM ${shop_daily_gmv_quality}
UNION ALL SELECT 'channel_writeoff_rate', count(*), coalesce(sum(pay_gmv), 0)
FROM ${channel_writeoff_rate}
UNION ALL SELECT 'channel_aov', count(*), coalesce(sum(pay_gmv), 0)
FROM ${channel_aov}
UNION ALL SELECT 'refund_rate_structure', count(*), coalesce(sum(pay_gmv), 0)
FROM ${refund_rate_structure}
UNION ALL SELECT 'channel_shop_gmv_contribution', count(*), coalesce(sum(shop_pay_gmv), 0)
FROM ${channel_shop_gmv_contribution}
UNION ALL SELECT 'shop_fulfillment_quadrant', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${shop_fulfillment_quadrant}
UNION ALL SELECT 'q2_root_cause', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${q2_root_cause}
UNION ALL SELECT 'channel_funnel', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${channel_funnel}
UNION ALL SELECT 'sku_pricing_activity_effect', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${sku_pricing_activity_effect}
UNION ALL SELECT 'agreement_settlement', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${agreement_settlement}
UNION ALL SELECT 'chain_vs_single', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${chain_vs_single}
UNION ALL SELECT 'settlement_quality', count(*), coalesce(sum(pay_gmv_30d), 0)
FROM ${settlement_quality}
