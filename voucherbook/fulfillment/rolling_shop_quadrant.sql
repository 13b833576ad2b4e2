WITH days AS ${shop_daily_rollup},
totals AS (
    SELECT dt, shop_id, sum(pay_gmv) AS pay_gmv_30d,
           round(decimal_division(sum(writeoff_gmv)::DECIMAL(20, 2), nullif(pay_gmv_30d, 0), 18), 6)
               AS writeoff_rate_30d
    FROM (SELECT *, stat_date + unnest(range(30))::INT AS dt FROM days)
    WHERE dt <= (SELECT max(stat_date) FROM days)
    GROUP BY dt, shop_id
)
SELECT *, median(pay_gmv_30d::DECIMAL(24, 3)) OVER (PARTITION BY dt) AS pay_gmv_median,
       median(writeoff_rate_30d::DECIMAL(24, 7)) OVER (PARTITION BY dt) AS writeoff_rate_median,
       if(pay_gmv_30d >= pay_gmv_median, 1, 3) + if(writeoff_rate_30d >= writeoff_rate_median, 0, 1) AS quadrant
FROM totals
