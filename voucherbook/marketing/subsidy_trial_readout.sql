WITH offers AS (
    SELECT unnest(['all', coalesce(left(quadrant, 2), 'untiered')]) AS segment, arm, pay_status,
           coalesce(writeoff_gmv, 0) AS redeemed, coalesce(refund_amount, 0) AS refunded,
           coalesce(platform_subsidy, 0) AS subsidy
    FROM (SELECT DISTINCT * FROM subsidy_trial WHERE arm IN ('control', 'half', 'full'))
    LEFT JOIN ${shop_fulfillment_quadrant} USING (shop_id)
), arms AS (
    SELECT segment, arm, count(*) AS offers, count(*) FILTER (pay_status = 1) AS purchases,
           avg(redeemed) AS mean_writeoff, avg(refunded) AS mean_refund, avg(subsidy) AS mean_subsidy,
           var_samp(redeemed) / count(*) AS variance
    FROM offers GROUP BY ALL
), splits AS (
    SELECT segment, 3 * sum(offers * offers) / sum(offers) - sum(offers) AS split_chi2 FROM arms GROUP BY ALL
)
SELECT a.* EXCLUDE (variance), a.mean_writeoff - c.mean_writeoff AS gain, sqrt(a.variance + c.variance) AS std_error,
       split_chi2
FROM arms a
JOIN splits USING (segment)
LEFT JOIN arms c ON c.segment = a.segment AND c.arm = 'control' AND a.arm <> 'control' AND least(a.offers, c.offers) > 1
