WITH counted (table_name, names, rows_checked, filled) AS (
    SELECT 'order_intake', ['order_id', 'shop_id', 'sku_id', 'channel', 'account_type', 'pay_time'], count(*),
           [count(order_id), count(shop_id), count(sku_id), count(channel), count(account_type), count(pay_time)]
    FROM order_intake
    UNION ALL
    SELECT 'voucher_event', ['order_id', 'event_type', 'event_time'], count(*),
           [count(order_id), count(event_type), count(event_time)]
    FROM voucher_event
    UNION ALL
    SELECT 'shop_update', ['shop_id', 'shop_name', 'district', 'biz_type', 'effective_at'], count(*),
           [count(shop_id), count(shop_name), count(district), count(biz_type), count(effective_at)]
    FROM shop_update
)
SELECT table_name, unnest(names) AS column_name, rows_checked, rows_checked - unnest(filled) AS violations
FROM counted
