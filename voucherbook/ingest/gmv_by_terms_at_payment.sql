WITH totals AS (
    SELECT o.shop_id,
           CASE WHEN has_agreement = 1 THEN 'agreement' WHEN version_no IS NULL THEN 'unknown' ELSE 'none' END
               AS terms,
           count(*) AS pay_orders, sum(user_pay) AS pay_gmv,
           coalesce(sum(writeoff_gmv), 0) AS writeoff_gmv, coalesce(sum(refund_amount), 0) AS refund_amount
    FROM voucher_order o
    LEFT JOIN ${shop_terms_history} periods
        ON periods.shop_id = o.shop_id
        AND pay_time >= coalesce(valid_from, '-infinity') AND pay_time < coalesce(valid_to, 'infinity')
    GROUP BY 1, 2
)
SELECT *, writeoff_gmv / nullif(pay_gmv, 0) AS writeoff_rate FROM totals
