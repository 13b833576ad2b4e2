WITH sales AS (
    SELECT shop_id, ((SELECT max(pay_time)::DATE FROM voucher_order) - pay_time::DATE) // 30 AS periods_ago,
           count(*) AS orders, sum(user_pay) AS paid, coalesce(sum(writeoff_gmv), 0) AS redeemed
    FROM voucher_order
    GROUP BY 1, 2
), visits AS (
    SELECT shop_id, floor(((SELECT max(pay_time)::DATE FROM voucher_order) - stat_date) / 30) AS periods_ago,
           sum(exposure) AS seen
    FROM traffic_daily
    GROUP BY 1, 2
), factors AS (
    SELECT shop_id, periods_ago, redeemed,
           CASE WHEN seen > 0 AND paid > 0 AND redeemed > 0
                THEN [seen, orders / seen, paid / orders, redeemed / paid] END AS factor
    FROM sales LEFT JOIN visits USING (shop_id, periods_ago)
), compared AS (
    SELECT shop_id, coalesce(earlier.redeemed, 0) AS was, coalesce(later.redeemed, 0) AS became,
           [ln(later.factor[i] / earlier.factor[i]) FOR i IN [1, 2, 3, 4]] AS growth,
           if(became = was, was, (became - was) / nullif(list_sum(growth), 0)) AS weight
    FROM (FROM factors WHERE periods_ago = 1) earlier
    FULL JOIN (FROM factors WHERE periods_ago = 0) later USING (shop_id)
)
SELECT shop_id, was AS previous_writeoff_gmv, became AS current_writeoff_gmv,
       weight * growth[1] AS exposure_effect, weight * growth[2] AS conversion_effect,
       weight * growth[3] AS order_value_effect, weight * growth[4] AS redemption_effect
FROM compared
