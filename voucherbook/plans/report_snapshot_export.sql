SELECT report, record_no, shop_id, shop_name, pay_gmv_30d::VARCHAR AS pay_gmv_text,
       writeoff_rate_30d::VARCHAR AS writeoff_rate_text, settlement_amount_30d::VARCHAR AS settlement_text
FROM (
    SELECT *, 'shop_fulfillment_quadrant' AS report,
           row_number() OVER (ORDER BY priority_rank, writeoff_rate_30d DESC NULLS LAST, shop_id) AS record_no
    FROM ${shop_fulfillment_quadrant}
    UNION ALL BY NAME
    SELECT *, 'settlement_quality' AS report,
           row_number() OVER (ORDER BY settlement_amount_30d DESC, shop_id) AS record_no
    FROM ${settlement_quality}
)
