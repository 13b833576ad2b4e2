WITH leads AS (
    SELECT shop_id, lower(rtrim(district, ' ')) AS district, quadrant, coalesce(sum(writeoff_gmv), 0)
        AS writeoff_gmv_30d
    FROM ${recent_orders} JOIN ${current_shop_quadrant} USING (shop_id) JOIN shop USING (shop_id)
    WHERE quadrant IN (1, 3) AND is_chain IS DISTINCT FROM 1 AND has_agreement IS DISTINCT FROM 1
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY district ORDER BY writeoff_gmv_30d DESC) AS district_rank FROM leads
