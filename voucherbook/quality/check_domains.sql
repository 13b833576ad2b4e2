SELECT 'order_intake' AS table_name, 'channel' AS column_name, 'max_length' AS rule, 'error' AS severity,
       count(*) FILTER (length(channel) > 20) AS violations FROM order_intake
UNION ALL SELECT 'order_intake', 'account_type', 'max_length', 'error',
       count(*) FILTER (length(account_type) > 30) FROM order_intake
UNION ALL SELECT 'order_intake', 'channel', 'listed_value', 'warning',
       count(*) FILTER (channel NOT IN ('search', 'short_video', 'live')) FROM order_intake
UNION ALL SELECT 'order_intake', 'account_type', 'listed_value', 'warning',
       count(*) FILTER (account_type NOT IN ('koc_creator', 'agency_official', 'merchant_self')) FROM order_intake
UNION ALL SELECT 'order_intake', 'creator_level', 'range', 'warning',
       count(*) FILTER (creator_level < 1 OR creator_level > 8) FROM order_intake
UNION ALL SELECT 'order_intake', 'quantity', 'range', 'error',
       count(*) FILTER (quantity < 1) FROM order_intake
UNION ALL SELECT 'voucher_event', 'refund_reason', 'max_length', 'error',
       count(*) FILTER (length(refund_reason) > 255) FROM voucher_event
UNION ALL SELECT 'shop_update', 'shop_name', 'max_length', 'error',
       count(*) FILTER (length(shop_name) > 255) FROM shop_update
UNION ALL SELECT 'shop_update', 'district', 'max_length', 'error',
       count(*) FILTER (length(district) > 50) FROM shop_update
UNION ALL SELECT 'shop_update', 'biz_type', 'max_length', 'error',
       count(*) FILTER (length(biz_type) > 100) FROM shop_update
UNION ALL SELECT 'shop_update', 'is_chain', 'listed_value', 'warning',
       count(*) FILTER (is_chain NOT IN (0, 1)) FROM shop_update
UNION ALL SELECT 'shop_update', 'has_agreement', 'listed_value', 'warning',
       count(*) FILTER (has_agreement NOT IN (0, 1)) FROM shop_update
