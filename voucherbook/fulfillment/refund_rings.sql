WITH RECURSIVE links AS MATERIALIZED (
    SELECT user_id, shop_id, coalesce(sum(refund_amount), 0) AS refunded
    FROM voucher_order
    WHERE refund_status = 1 AND user_id IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
), labels (shop_id, ring_id) USING KEY (shop_id) AS (
    -- Each shop takes the least label that reaches it through a user, until no label changes.
    SELECT DISTINCT shop_id, shop_id FROM links
    UNION ALL
    SELECT shop_id, min(offered)
    FROM (SELECT user_id, min(ring_id) AS offered FROM labels JOIN links USING (shop_id) GROUP BY user_id)
    JOIN links USING (user_id)
    JOIN recurring.labels known USING (shop_id)
    WHERE offered < known.ring_id
    GROUP BY shop_id
), ringed AS (
    SELECT * FROM links JOIN labels USING (shop_id)
), rings AS (
    SELECT ring_id, count(DISTINCT user_id) AS ring_users, count(DISTINCT shop_id) AS ring_shops,
           sum(refunded) AS ring_refund_amount
    FROM ringed
    GROUP BY ring_id
)
SELECT *
FROM (SELECT 'user' AS member_type, user_id AS member_id, ring_id FROM ringed
      UNION SELECT 'shop', shop_id, ring_id FROM ringed)
JOIN rings USING (ring_id)
