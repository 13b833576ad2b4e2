WITH cells AS (
    SELECT * REPLACE (lower(rtrim(channel, ' ')) AS channel, lower(rtrim(account_type, ' ')) AS account_type)
    FROM traffic_daily
    QUALIFY max(stat_date) OVER () - stat_date < 30
), visits AS (
    SELECT channel, account_type, sum(exposure)::BIGINT AS exposure_30d, sum(clicks)::BIGINT AS clicks_30d,
           sum(detail_views)::BIGINT AS detail_views_30d
    FROM cells
    GROUP BY ALL
), payments AS (
    SELECT channel, account_type, count(*) AS orders, sum(user_pay) AS paid
    FROM (SELECT pay_time::DATE AS stat_date, lower(rtrim(channel, ' ')) AS channel,
                 lower(rtrim(account_type, ' ')) AS account_type, user_pay
          FROM voucher_order)
    SEMI JOIN cells USING (stat_date, channel, account_type)
    GROUP BY ALL
)
SELECT visits.*, coalesce(orders, 0) AS orders_30d, coalesce(paid, 0) AS pay_gmv_30d,
       round(decimal_division(clicks_30d::DECIMAL(20, 2), nullif(exposure_30d, 0), 18), 4) AS ctr,
       round(decimal_division(detail_views_30d::DECIMAL(20, 2), nullif(clicks_30d, 0), 18), 4) AS detail_per_click,
       round(decimal_division(orders_30d::DECIMAL(20, 2), nullif(detail_views_30d, 0), 18), 4) AS order_per_detail,
       round(round(decimal_division(pay_gmv_30d::DECIMAL(20, 2), nullif(detail_views_30d, 0), 18), 6), 4)
           AS pay_gmv_per_detail,
       round(round(decimal_division(pay_gmv_30d::DECIMAL(20, 2), nullif(orders_30d, 0), 18), 6), 2) AS aov
FROM visits LEFT JOIN payments USING (channel, account_type)
