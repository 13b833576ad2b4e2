WITH messages AS MATERIALIZED (
    SELECT DISTINCT feed_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM traffic_feed
), fields AS (
    SELECT feed_id, body,
           if(json_exists(body, 'stat_date'), body ->> 'stat_date', body ->> 'date') AS day_text,
           lower(rtrim(body ->> 'channel', ' ')) AS source,
           lower(rtrim(body ->> 'account_type', ' ')) AS account,
           [body ->> 'shop_id', body ->> 'creator_level']
               || [if(json_exists(body, name), body ->> name, '0') FOR name IN ['exposure', 'clicks', 'detail_views']]
               AS numbers
    FROM messages
), judged AS MATERIALIZED (
    SELECT *, CASE
        WHEN body IS NULL THEN 'malformed'
        WHEN day_text IS NULL OR numbers[1] IS NULL OR source IS NULL OR account IS NULL THEN 'missing_value'
        WHEN try_cast(day_text AS DATE)::VARCHAR IS DISTINCT FROM day_text OR length(day_text) <> 10
             OR length(source) > 20 OR length(account) > 30
             OR list_bool_or([NOT regexp_full_match(n, '-?[0-9]+') OR try_cast(n AS BIGINT) IS NULL
                              FOR n IN numbers IF n IS NOT NULL])
             OR try_cast(numbers[2] AS BIGINT) NOT BETWEEN -128 AND 127 THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM fields
), cells AS (
    SELECT feed_id, day_text::DATE AS stat_date, numbers[1]::BIGINT AS shop_id, source AS channel,
           account AS account_type, numbers[2]::TINYINT AS creator_level, numbers[3]::BIGINT AS exposure,
           numbers[4]::BIGINT AS clicks, numbers[5]::BIGINT AS detail_views
    FROM judged
    WHERE status = 'ok'
)
SELECT * FROM (SELECT feed_id, status FROM judged) LEFT JOIN cells USING (feed_id)
