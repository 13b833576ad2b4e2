WITH visits AS (
    SELECT shop_id, lower(rtrim(channel, ' ')) AS channel,
           sum(exposure) AS seen, sum(clicks) AS clicked, sum(detail_views) AS viewed
    FROM traffic_daily
    WHERE (SELECT max(stat_date) FROM traffic_daily) - stat_date < 30
    GROUP BY ALL
), sales AS (
    SELECT shop_id, lower(rtrim(channel, ' ')) AS channel, count(*) AS orders,
           count(*) FILTER (writeoff_status = 1) AS redemptions, sum(user_pay) AS paid, sum(writeoff_gmv) AS redeemed
    FROM voucher_order
    WHERE (SELECT max(stat_date) FROM traffic_daily) - pay_time::DATE BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT shop_id, channel, coalesce(seen, 0)::BIGINT AS exposure, coalesce(clicked, 0)::BIGINT AS clicks,
       coalesce(viewed, 0)::BIGINT AS detail_views, coalesce(orders, 0) AS pay_orders,
       coalesce(redemptions, 0) AS writeoff_orders, coalesce(paid, 0) AS pay_gmv,
       coalesce(redeemed, 0) AS writeoff_gmv,
       clicks / nullif(exposure, 0) AS ctr,
       pay_orders / nullif(detail_views, 0) AS order_per_detail,
       writeoff_orders / nullif(pay_orders, 0) AS writeoff_per_order,
       1000 * writeoff_gmv / nullif(exposure, 0) AS writeoff_gmv_per_mille
FROM visits FULL JOIN sales USING (shop_id, channel)
