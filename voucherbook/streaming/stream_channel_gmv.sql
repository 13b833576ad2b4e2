SELECT date_trunc('hour', pay_time) AS hour_start, lower(rtrim(channel, ' ')) AS channel,
       lower(rtrim(account_type, ' ')) AS account_type, count(*) AS pay_orders, sum(user_pay) AS pay_gmv,
       coalesce(sum(platform_subsidy), 0) AS platform_subsidy, avg(user_pay) AS aov
FROM voucher_order
GROUP BY 1, 2, 3
