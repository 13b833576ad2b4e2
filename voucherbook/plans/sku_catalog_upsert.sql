WITH winners AS (
    SELECT DISTINCT ON (sku_id) * EXCLUDE (upload_id, status)
    FROM ${read_sku_upload} SEMI JOIN shop USING (shop_id)
    ORDER BY sku_id, upload_id DESC
)
SELECT * EXCLUDE (created_at), 'kept' AS action FROM sku ANTI JOIN winners USING (sku_id)
UNION ALL BY NAME
SELECT winners.*, sku_type, round(winners.original_price * 0.1, 2) AS platform_subsidy_cap,
       if(sku.sku_id IS NULL, 'inserted', 'updated') AS action
FROM winners LEFT JOIN sku ON sku.sku_id = winners.sku_id
