WITH troubled AS (FROM ${rolling_shop_quadrant} QUALIFY dt = max(dt) OVER () AND quadrant = 2),
served AS (SELECT shop_id, writeoff_time::DATE AS served_on, count(*) AS vouchers FROM voucher_order GROUP BY ALL),
workload AS (
    SELECT shop_id, pay_gmv_30d, writeoff_rate_30d,
           (SELECT count(*) FROM voucher_order o
            WHERE o.shop_id = troubled.shop_id AND (writeoff_time::DATE <= dt OR refund_time::DATE <= dt) IS NOT TRUE)
               AS open_orders,
           (SELECT coalesce(max(vouchers), 0) FROM served
            WHERE served.shop_id = troubled.shop_id AND served_on BETWEEN dt - 29 AND dt) AS daily_capacity
    FROM troubled
)
SELECT *, open_orders / nullif(daily_capacity, 0) AS backlog_days,
       if(open_orders > 7 * daily_capacity, 'limit_traffic', 'inspect') AS action
FROM workload
