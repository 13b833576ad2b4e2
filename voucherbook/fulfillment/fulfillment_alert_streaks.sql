WITH alerts AS (
    SELECT *, lag(dt) OVER (PARTITION BY shop_id ORDER BY dt) IS DISTINCT FROM dt - 1 AS is_first
    FROM ${rolling_shop_quadrant}
    WHERE quadrant = 2
)
SELECT shop_id, start_date, max(dt) AS end_date, count(*)::INT AS streak_days,
       min(writeoff_rate_30d) AS lowest_rate,
       max(dt) = (SELECT max(pay_time)::DATE FROM voucher_order) AS is_ongoing
FROM (SELECT *, max(dt) FILTER (is_first) OVER (PARTITION BY shop_id ORDER BY dt) AS start_date FROM alerts)
GROUP BY shop_id, start_date
