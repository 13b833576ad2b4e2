WITH days AS (
    SELECT dt, dt >= DATE '2025-01-01' AND (dt - DATE '2025-01-01') % 30 < 7 AS on_sale
    FROM (SELECT min(pay_time)::DATE + unnest(range(max(pay_time)::DATE - min(pay_time)::DATE + 1))::INT AS dt
          FROM voucher_order)
), calendar AS (
    SELECT *, (count(*) FILTER (on_sale) OVER ())::INT AS sale_days,
           (count(*) FILTER (NOT on_sale) OVER ())::INT AS other_days
    FROM days
)
SELECT lower(rtrim(channel, ' ')) AS channel, is_activity_sku IS NOT DISTINCT FROM 1 AS is_activity,
       sale_days, other_days,
       count(*) FILTER (on_sale) AS sale_orders,
       count(*) FILTER (NOT on_sale) AS other_orders,
       coalesce(sum(user_pay) FILTER (on_sale), 0) AS sale_gmv,
       coalesce(sum(user_pay) FILTER (NOT on_sale), 0) AS other_gmv,
       coalesce(sum(platform_subsidy) FILTER (on_sale), 0) AS sale_subsidy,
       coalesce(sum(platform_subsidy) FILTER (NOT on_sale), 0) AS other_subsidy,
       sale_orders * other_days / nullif(other_orders * sale_days, 0) AS order_lift
FROM voucher_order JOIN sku USING (sku_id) JOIN calendar ON dt = pay_time::DATE
GROUP BY 1, 2, 3, 4
