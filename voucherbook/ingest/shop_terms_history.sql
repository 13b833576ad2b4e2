WITH versions AS (
    SELECT shop_id, NULL AS valid_from, has_agreement, agreement_target, agreement_rebate_rate FROM shop
    UNION
    SELECT shop_id, effective_at, has_agreement, agreement_target, agreement_rebate_rate
    FROM shop_update
    WHERE shop_id IS NOT NULL AND effective_at IS NOT NULL
    QUALIFY update_id = max(update_id) OVER (PARTITION BY shop_id, effective_at)
), changes AS (
    SELECT *, json_array(has_agreement, agreement_target, agreement_rebate_rate)::VARCHAR AS terms
    FROM versions
    QUALIFY terms IS DISTINCT FROM lag(terms) OVER (PARTITION BY shop_id ORDER BY valid_from NULLS FIRST)
)
SELECT shop_id, (row_number() OVER w)::INT AS version_no, valid_from, lead(valid_from) OVER w AS valid_to,
       has_agreement, agreement_target, agreement_rebate_rate
FROM changes
WINDOW w AS (PARTITION BY shop_id ORDER BY valid_from NULLS FIRST)
