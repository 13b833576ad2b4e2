SELECT *, writeoff_gmv * 0.025 AS commission, writeoff_gmv * 0.006 AS payment_fee
FROM ${shop_daily_rollup}
