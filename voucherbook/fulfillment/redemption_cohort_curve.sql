SELECT date_trunc('week', pay_time)::DATE AS pay_week, lower(rtrim(channel, ' ')) AS channel, age_days,
       count(*) AS observed_orders,
       count(*) FILTER (writeoff_time::DATE <= pay_time::DATE + age_days) AS redeemed_orders,
       count(*) FILTER (refund_time::DATE <= pay_time::DATE + age_days) AS refunded_orders,
       redeemed_orders / observed_orders AS redeemed_share,
       refunded_orders / observed_orders AS refunded_share
FROM (SELECT *, unnest(range(16))::INT AS age_days FROM voucher_order)
WHERE pay_time::DATE + age_days <= (SELECT max(pay_time)::DATE FROM voucher_order)
GROUP BY 1, 2, 3
