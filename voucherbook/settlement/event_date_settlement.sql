WITH postings (shop_id, posted_at, paid, redeemed, refunded) AS (
    SELECT shop_id, pay_time, user_pay, 0, 0 FROM voucher_order
    UNION ALL
    SELECT shop_id, coalesce(writeoff_time, pay_time), 0, coalesce(writeoff_gmv, 0), 0 FROM voucher_order
    UNION ALL
    SELECT shop_id, coalesce(refund_time, pay_time), 0, 0, coalesce(refund_amount, 0) FROM voucher_order
)
SELECT shop_id, posted_at::DATE AS posting_date,
       sum(paid) AS pay_gmv, sum(redeemed) AS writeoff_gmv, sum(refunded) AS refund_amount,
       round(sum(redeemed) * 0.025, 2) AS commission,
       round(sum(redeemed) * 0.006, 2) AS payment_fee,
       round(sum(redeemed) * 0.969 - sum(refunded), 2) AS settlement_amount
FROM postings
GROUP BY ALL
