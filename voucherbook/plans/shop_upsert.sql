WITH winners AS (
    SELECT DISTINCT ON (shop_id) * EXCLUDE (update_id, received_at)
    FROM shop_update
    WHERE shop_id IS NOT NULL AND effective_at IS NOT NULL
      AND length(shop_name) <= 255 AND length(district) <= 50 AND length(biz_type) <= 100
    ORDER BY shop_id, effective_at DESC, update_id DESC
)
SELECT *, if(shop_id IN (SELECT shop_id FROM shop), 'updated', 'inserted') AS action FROM winners
UNION ALL
SELECT * EXCLUDE (created_at), NULL, 'kept' FROM shop ANTI JOIN winners USING (shop_id)
