WITH tiered AS (
    SELECT *, round(decimal_division(writeoff_gmv_30d::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6) AS rate,
           median(pay_gmv_30d::DECIMAL(24, 6)) OVER () AS sales_median,
           median(rate::DECIMAL(24, 7)) OVER () AS rate_median,
           if(pay_gmv_30d >= sales_median, 1, 3) + if(rate >= rate_median, 0, 1) AS tier
    FROM ${shop_window_totals}
)
SELECT shop_id, shop_name, district, biz_type, is_chain, has_agreement,
       pay_gmv_30d, writeoff_gmv_30d, round(rate, 4) AS writeoff_rate_30d,
       refund_amount_30d, settlement_amount_30d, commission_30d, payment_fee_30d, rebate_amount_30d,
       sales_median AS pay_gmv_30d_median,
       round(rate_median, 4) AS writeoff_rate_30d_median,
       -- The printed names of quadrants 1 to 4.
       ['Q1 高GMV·高核销（核心优质）', 'Q2 高GMV·低核销（履约短板）',
        'Q3 低GMV·高核销（增长潜力）', 'Q4 低GMV·低核销（治理/淘汰）'][tier] AS quadrant,
       dense_rank() OVER (ORDER BY tier, pay_gmv_30d DESC) AS priority_rank
FROM tiered JOIN shop USING (shop_id)
