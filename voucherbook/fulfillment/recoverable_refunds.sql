WITH cells AS (
    SELECT shop_id, lower(rtrim(channel, ' ')) AS channel, sum(user_pay) AS paid,
           coalesce(sum(refund_amount) FILTER (refund_time::DATE - pay_time::DATE BETWEEN 0 AND 7
                                               AND (writeoff_time <= refund_time) IS NOT TRUE), 0) AS regretted
    FROM voucher_order
    WHERE (SELECT max(pay_time)::DATE FROM voucher_order) - pay_time::DATE >= 7
    GROUP BY ALL
), searched AS (FROM cells WHERE channel = 'search' AND paid > 0),
rated AS (
    SELECT cells.*,
           coalesce(searched.regretted / searched.paid, (SELECT sum(regretted) / sum(paid) FROM searched)) AS usual_rate
    FROM cells LEFT JOIN searched ON searched.shop_id = cells.shop_id
)
SELECT channel, sum(paid) AS pay_gmv, sum(regretted) AS t7_refund_amount,
       sum(paid * usual_rate) AS benchmark_refund_amount,
       greatest(t7_refund_amount - benchmark_refund_amount, 0) AS recoverable_gmv,
       recoverable_gmv * 0.031 AS recoverable_fees
FROM rated
GROUP BY channel
