WITH redemptions AS (
    SELECT shop_id, agreement_target, writeoff_time::DATE AS dt,
           date_trunc('quarter', writeoff_time)::DATE AS quarter_start,
           coalesce(writeoff_gmv, 0) AS amount,
           sum(amount) OVER (PARTITION BY shop_id, quarter_start ORDER BY dt) AS by_end_of_day
    FROM voucher_order JOIN shop USING (shop_id)
    WHERE has_agreement = 1 AND agreement_target > 0 AND writeoff_time IS NOT NULL
)
SELECT shop_id, quarter_start, agreement_target,
       count(*) AS writeoff_orders,
       sum(amount) AS writeoff_gmv,
       sum(amount) / agreement_target AS attainment,
       min(dt) FILTER (by_end_of_day >= agreement_target) AS reached_date
FROM redemptions
GROUP BY shop_id, quarter_start, agreement_target
