WITH vouchers AS (
    SELECT shop_id, user_pay, pay_time::DATE AS opened,
           greatest(opened, coalesce(least(writeoff_time, refund_time)::DATE, DATE 'infinity')) AS closed
    FROM voucher_order
)
SELECT shop_id, dt,
       count(*) FILTER (opened = dt) AS opened_orders,
       count(*) FILTER (closed = dt) AS closed_orders,
       count(*) FILTER (opened <= dt AND dt < closed) AS open_orders,
       coalesce(sum(user_pay) FILTER (opened <= dt AND dt < closed), 0) AS open_gmv
FROM ${shop_calendar} JOIN vouchers USING (shop_id)
GROUP BY ALL
