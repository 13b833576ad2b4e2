WITH shares AS (
    SELECT dt, channel, shop_id, shop_name, shop_pay_gmv,
           sum(shop_pay_gmv) OVER (PARTITION BY dt, channel) AS channel_pay_gmv,
           if(channel_pay_gmv = 0, 0, round(decimal_division(shop_pay_gmv::DECIMAL(20, 2), channel_pay_gmv, 18), 6))
               AS channel_gmv_share
    FROM ${channel_shop_sales} JOIN shop USING (shop_id)
), running AS (
    SELECT *, rank() OVER (PARTITION BY dt, channel ORDER BY shop_pay_gmv DESC) AS channel_rank,
           sum(channel_gmv_share) OVER (PARTITION BY dt, channel ORDER BY shop_pay_gmv DESC, shop_id) AS so_far
    FROM shares
)
SELECT * EXCLUDE (so_far),
       lag(so_far, 9) OVER (PARTITION BY dt, channel ORDER BY channel_rank, shop_id) AS top10_channel_gmv_share
FROM running
