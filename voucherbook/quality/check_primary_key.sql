WITH keyed (table_name, parts, whole_row) AS (
    SELECT 'voucher_order', [order_id::VARCHAR], to_json(t) FROM voucher_order t
    UNION ALL
    SELECT 'order_intake', [order_id::VARCHAR], to_json(t) FROM order_intake t
    UNION ALL
    SELECT 'voucher_event', [order_id::VARCHAR, lower(rtrim(event_type, ' '))], to_json(t) FROM voucher_event t
    UNION ALL
    SELECT 'traffic_daily',
           [stat_date::VARCHAR, shop_id::VARCHAR, lower(rtrim(channel, ' ')), lower(rtrim(account_type, ' '))],
           to_json(t)
    FROM traffic_daily t
)
SELECT table_name, array_to_string([coalesce(part, 'NULL') FOR part IN parts], '|') AS key_text,
       count(*) AS row_count, count(DISTINCT whole_row) AS distinct_rows,
       bool_or(list_count(parts) < len(parts)) AS has_null
FROM keyed
GROUP BY 1, 2
HAVING row_count > 1 OR has_null
