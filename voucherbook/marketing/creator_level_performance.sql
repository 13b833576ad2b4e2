WITH visits AS (
    SELECT lower(rtrim(channel, ' ')) AS channel, if(creator_level BETWEEN 1 AND 8, creator_level, 0) AS level,
           sum(exposure) AS seen, sum(clicks) AS clicked, sum(detail_views) AS viewed
    FROM traffic_daily
    WHERE lower(rtrim(account_type, ' ')) = 'koc_creator'
    GROUP BY ALL
), sales AS (
    SELECT lower(rtrim(channel, ' ')) AS channel, if(creator_level BETWEEN 1 AND 8, creator_level, 0) AS level,
           count(*) AS orders, count(DISTINCT shop_id) AS shops, sum(user_pay) AS paid, sum(writeoff_gmv) AS redeemed
    FROM voucher_order
    WHERE lower(rtrim(account_type, ' ')) = 'koc_creator'
    GROUP BY ALL
)
SELECT channel, level::TINYINT AS creator_level, coalesce(seen, 0)::BIGINT AS exposure,
       coalesce(clicked, 0)::BIGINT AS clicks, coalesce(viewed, 0)::BIGINT AS detail_views,
       coalesce(orders, 0) AS pay_orders, coalesce(shops, 0) AS shop_cnt,
       coalesce(paid, 0) AS pay_gmv, coalesce(redeemed, 0) AS writeoff_gmv,
       clicks / nullif(exposure, 0) AS ctr,
       pay_orders / nullif(detail_views, 0) AS order_per_detail,
       writeoff_gmv / nullif(pay_gmv, 0) AS writeoff_rate
FROM visits FULL JOIN sales USING (channel, level)
