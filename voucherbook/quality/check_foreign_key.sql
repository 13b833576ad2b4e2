WITH used (table_name, column_name, missing_id) AS (
    SELECT 'sku', 'shop_id', shop_id FROM sku
    UNION ALL SELECT 'voucher_order', 'shop_id', shop_id FROM voucher_order
    UNION ALL SELECT 'traffic_daily', 'shop_id', shop_id FROM traffic_daily
    UNION ALL SELECT 'order_intake', 'shop_id', shop_id FROM order_intake
    UNION ALL SELECT 'voucher_event', 'shop_id', shop_id FROM voucher_event
    UNION ALL SELECT 'voucher_order', 'sku_id', sku_id FROM voucher_order
    UNION ALL SELECT 'order_intake', 'sku_id', sku_id FROM order_intake
    UNION ALL SELECT 'voucher_event', 'order_id', order_id FROM voucher_event
), known (column_name, missing_id) AS (
    SELECT 'shop_id', shop_id FROM shop
    UNION SELECT 'sku_id', sku_id FROM sku
    UNION SELECT 'order_id', order_id FROM voucher_order
    UNION SELECT 'order_id', order_id FROM order_intake
)
SELECT table_name, column_name, missing_id, count(*) AS row_count
FROM used ANTI JOIN known USING (column_name, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
