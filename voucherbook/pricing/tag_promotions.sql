SELECT stat_date, shop_id, channel, account_type, exposure,
       stat_date >= DATE '2025-01-01' AND (stat_date - DATE '2025-01-01') % 30 < 7 AS is_sale_day,
       lower(rtrim(channel, ' ')) || ':' || dayname(stat_date)
           IN ('short_video:Wednesday', 'short_video:Saturday', 'live:Thursday', 'live:Sunday') AS is_boost_day
FROM traffic_daily
