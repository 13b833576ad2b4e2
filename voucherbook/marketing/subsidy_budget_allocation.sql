WITH deals AS (
    SELECT lower(rtrim(district, ' ')) AS district, sku_id, count(*) FILTER (writeoff_status = 1) AS redemptions,
           greatest(sum(original_price::DECIMAL(24, 2) * quantity) * 0.1, 0) AS cap,
           coalesce(sum(platform_subsidy), 0) AS subsidy,
           cap / nullif(redemptions, 0) AS full_at
    FROM ${recent_orders} JOIN shop USING (shop_id)
    GROUP BY 1, 2
), judged AS (
    -- A deal is full if raising the level to where it fills up still fits the budget.
    SELECT *, greatest(sum(subsidy) OVER everyone, 0) AS budget,
           sum(cap) OVER rising + full_at * (sum(redemptions) OVER everyone - sum(redemptions) OVER rising)
               <= budget AS is_full
    FROM deals
    WINDOW everyone AS (PARTITION BY district), rising AS (PARTITION BY district ORDER BY full_at NULLS LAST)
)
SELECT district, sku_id, redemptions, cap::DOUBLE AS cap, budget::DOUBLE AS budget,
       CASE WHEN redemptions = 0 THEN 0 WHEN is_full THEN cap::DOUBLE
            ELSE redemptions * (budget - sum(if(is_full, cap, 0)) OVER everyone)
                 / sum(if(is_full, 0, redemptions)) OVER everyone
       END AS allocation
FROM judged
WINDOW everyone AS (PARTITION BY district)
