WITH days AS ${shop_daily_rollup},
spans AS (SELECT shop_id, min(stat_date) AS first_day, max(max(stat_date)) OVER () AS last_day FROM days GROUP BY 1)
SELECT shop_id, stat_date AS dt, coalesce(pay_gmv, 0) AS pay_gmv, coalesce(writeoff_gmv, 0) AS writeoff_gmv,
       coalesce(refund_amount, 0) AS refund_amount
FROM (SELECT shop_id, first_day + unnest(range(last_day - first_day + 1))::INT AS stat_date FROM spans)
LEFT JOIN days USING (shop_id, stat_date)
