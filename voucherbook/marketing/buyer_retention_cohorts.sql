WITH first_orders AS (
    SELECT DISTINCT ON (user_id) user_id, date_trunc('week', pay_time)::DATE AS cohort_week,
           lower(rtrim(channel, ' ')) AS first_channel
    FROM voucher_order
    WHERE user_id IS NOT NULL
    ORDER BY user_id, pay_time, order_id
), buyers AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_channel) AS cohort_buyers FROM first_orders
)
SELECT cohort_week, first_channel, ((pay_time::DATE - cohort_week) // 7)::INT AS week_no, cohort_buyers,
       count(DISTINCT user_id) AS active_buyers, sum(user_pay) AS pay_gmv,
       active_buyers / cohort_buyers AS retention
FROM voucher_order JOIN buyers USING (user_id)
GROUP BY 1, 2, 3, 4
