SELECT shop_id, period_start, period_start + INTERVAL 24 HOURS AS period_end,
       count(DISTINCT event_id) FILTER (event_type = 'refund') AS refunds,
       count(DISTINCT event_id) FILTER (event_type = 'writeoff') AS writeoffs,
       refunds / (refunds + writeoffs) AS refund_share
FROM (
    SELECT *, time_bucket(INTERVAL 6 HOURS, event_time) - to_hours(unnest([0, 6, 12, 18])) AS period_start
    FROM voucher_event
    WHERE shop_id IS NOT NULL AND event_time IS NOT NULL
)
GROUP BY shop_id, period_start
HAVING refunds >= 3 AND refunds > writeoffs
