SELECT shop_id, dt, pay_gmv, (count(*) OVER w)::INT AS span_days, avg(pay_gmv) OVER w AS pay_gmv_avg7,
       sum(writeoff_gmv) OVER w / nullif(sum(pay_gmv) OVER w, 0) AS writeoff_rate_7d,
       sum(refund_amount) OVER w / nullif(sum(pay_gmv) OVER w, 0) AS refund_rate_7d
FROM ${shop_calendar}
WINDOW w AS (PARTITION BY shop_id ORDER BY dt RANGE INTERVAL 6 DAYS PRECEDING)
