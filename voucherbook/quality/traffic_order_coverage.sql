WITH visits AS (
    SELECT stat_date AS dt, shop_id, lower(rtrim(channel, ' ')) AS channel,
           lower(rtrim(account_type, ' ')) AS account_type, coalesce(sum(exposure), 0) AS seen,
           coalesce(sum(clicks), 0) AS clicked, coalesce(sum(detail_views), 0) AS viewed
    FROM traffic_daily
    GROUP BY ALL
), sales AS (
    SELECT pay_time::DATE AS dt, shop_id, lower(rtrim(channel, ' ')) AS channel,
           lower(rtrim(account_type, ' ')) AS account_type, count(*) AS orders, sum(user_pay) AS paid
    FROM voucher_order
    GROUP BY ALL
)
SELECT dt, channel, account_type,
       count(seen + orders) AS matched_cells,
       count(*) FILTER (orders IS NULL) AS traffic_only_cells,
       count(*) FILTER (seen IS NULL) AS order_only_cells,
       coalesce(sum(orders) FILTER (seen IS NULL), 0)::BIGINT AS uncovered_orders,
       coalesce(sum(paid) FILTER (seen IS NULL), 0) AS uncovered_gmv,
       count(*) FILTER (clicked > seen OR viewed > clicked OR coalesce(orders, 0) > viewed) AS inverted_cells
FROM visits FULL JOIN sales USING (dt, shop_id, channel, account_type)
GROUP BY ALL
