WITH winners AS (
    SELECT * FROM ${conform_traffic_feed} SEMI JOIN shop USING (shop_id)
    QUALIFY feed_id = max(feed_id) OVER (PARTITION BY stat_date, shop_id, channel, account_type)
)
SELECT coalesce(t.stat_date, w.stat_date) AS stat_date, coalesce(t.shop_id, w.shop_id) AS shop_id,
       coalesce(t.channel, w.channel) AS channel, coalesce(t.account_type, w.account_type) AS account_type,
       if(feed_id IS NULL, t.creator_level, w.creator_level) AS creator_level,
       if(feed_id IS NULL, t.exposure, w.exposure) AS exposure,
       if(feed_id IS NULL, t.clicks, w.clicks) AS clicks,
       if(feed_id IS NULL, t.detail_views, w.detail_views) AS detail_views,
       CASE WHEN feed_id IS NULL THEN 'kept' WHEN t.shop_id IS NULL THEN 'inserted' ELSE 'updated' END AS action,
       feed_id
FROM traffic_daily t
FULL JOIN winners w
    ON w.stat_date = t.stat_date AND w.shop_id = t.shop_id
    AND w.channel = lower(rtrim(t.channel, ' ')) AND w.account_type = lower(rtrim(t.account_type, ' '))
