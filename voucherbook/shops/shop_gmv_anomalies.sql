WITH days AS ${shop_calendar},
history AS (
    SELECT today.shop_id, today.dt, today.pay_gmv, earlier.pay_gmv::DECIMAL(20, 4) AS past,
           median(past) OVER (PARTITION BY today.shop_id, today.dt) AS baseline
    FROM days today JOIN days earlier ON earlier.shop_id = today.shop_id AND today.dt - earlier.dt BETWEEN 1 AND 28
)
SELECT shop_id, dt, pay_gmv, baseline, median(abs(past - baseline)) AS spread,
       if(pay_gmv > baseline, 'spike', 'drop') AS direction
FROM history
GROUP BY shop_id, dt, pay_gmv, baseline
HAVING count(*) = 28 AND spread > 0 AND abs(pay_gmv - baseline) > 3 * spread
