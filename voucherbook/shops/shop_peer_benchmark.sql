WITH shops AS (
    SELECT shop_id, lower(rtrim(district, ' ')) AS district, lower(rtrim(biz_type, ' ')) AS biz_type,
           sum(user_pay) AS paid, coalesce(sum(writeoff_gmv), 0) AS redeemed
    FROM ${recent_orders} JOIN shop USING (shop_id)
    GROUP BY ALL
)
SELECT shop_id, district, biz_type, count(*) OVER peers AS peer_cnt, paid AS pay_gmv_30d,
       if(peer_cnt > 0, percent_rank() OVER (PARTITION BY district, biz_type ORDER BY paid), NULL) AS gmv_percentile,
       redeemed / nullif(paid, 0) AS writeoff_rate,
       sum(redeemed) OVER peers / nullif(sum(paid) OVER peers, 0) AS peer_writeoff_rate
FROM shops
WINDOW peers AS (
    PARTITION BY district, biz_type ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
