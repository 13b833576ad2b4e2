WITH tiers AS (SELECT *, max(dt) OVER () - dt AS days_ago FROM ${rolling_shop_quadrant})
SELECT coalesce(earlier.quadrant, 0) AS previous_quadrant,
       coalesce(later.quadrant, 0) AS current_quadrant,
       count(*) AS shop_cnt,
       coalesce(sum(earlier.pay_gmv_30d), 0) AS previous_gmv,
       coalesce(sum(later.pay_gmv_30d), 0) AS current_gmv
FROM (FROM tiers WHERE days_ago = 30) earlier
FULL JOIN (FROM tiers WHERE days_ago = 0) later USING (shop_id)
GROUP BY ALL
