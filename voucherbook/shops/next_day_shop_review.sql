WITH reviewed AS (SELECT shop_id, (SELECT max(pay_time)::DATE FROM voucher_order) AS review_date FROM shop),
seen AS (SELECT shop_id, stat_date AS review_date, sum(exposure) AS views FROM traffic_daily GROUP BY ALL)
SELECT shop_id, review_date,
       count(*) FILTER (pay_time::DATE = review_date) AS pay_orders,
       coalesce(sum(user_pay) FILTER (pay_time::DATE = review_date), 0) AS pay_gmv,
       coalesce(sum(user_pay) FILTER (pay_time::DATE = review_date - 1), 0) AS previous_day_gmv,
       coalesce(sum(user_pay) FILTER (pay_time::DATE = review_date - 7), 0) AS previous_week_gmv,
       count(*) FILTER (writeoff_time::DATE = review_date) AS redemptions,
       count(*) FILTER (refund_time::DATE = review_date) AS refunds,
       coalesce(views, 0)::BIGINT AS exposure,
       pay_gmv / nullif(previous_week_gmv, 0) AS week_ratio,
       (review_date - max(pay_time)::DATE)::INT AS silent_days
FROM reviewed LEFT JOIN seen USING (shop_id, review_date) LEFT JOIN voucher_order USING (shop_id)
WHERE review_date IS NOT NULL
GROUP BY shop_id, review_date, views
