WITH pieces AS (
    SELECT DISTINCT upload_id, csv_line, regexp_extract_all(csv_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        AS raw
    FROM sku_upload
), lines AS (
    SELECT upload_id, len(raw) = 10 AND array_to_string(raw, ',') = csv_line AS well_formed,
           [nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '') FOR piece IN raw] AS f
    FROM pieces
), deals AS (
    SELECT upload_id, try_cast(f[1] AS BIGINT) AS sku_id, try_cast(f[2] AS BIGINT) AS shop_id,
           if(length(f[3]) <= 255, f[3], NULL) AS sku_name, if(length(f[4]) <= 100, f[4], NULL) AS category,
           try_cast(f[5] AS DECIMAL(10, 2)) AS original_price, try_cast(f[6] AS DECIMAL(10, 2)) AS deal_price,
           try_cast(f[7] AS TINYINT) AS exclusive_flag, try_cast(f[8] AS TINYINT) AS lowest_price_flag,
           try_cast(f[9] AS TINYINT) AS is_activity_sku, try_cast(f[10] AS DECIMAL(5, 4)) AS merchant_discount_rate
    FROM lines
), judged AS (
    SELECT upload_id, CASE
        WHEN well_formed IS NOT TRUE THEN 'malformed'
        WHEN f[1] = 'sku_id' THEN 'header'
        WHEN list_count(f[1:6]) < 6 THEN 'missing_value'
        WHEN typed_values < list_count(f)
             OR NOT list_bool_and([regexp_full_match(n, '-?[0-9]+') FOR n IN f[1:2] || f[7:9]])
             OR NOT list_bool_and([regexp_full_match(n, '-?[0-9]+(\.[0-9]+)?') FOR n IN [f[5], f[6], f[10]]])
            THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM lines
    JOIN (SELECT upload_id, list_count([UNPACK(COLUMNS(* EXCLUDE (upload_id))::VARCHAR)]) AS typed_values FROM deals)
    USING (upload_id)
)
SELECT judged.*, deals.* EXCLUDE (upload_id)
FROM judged LEFT JOIN deals ON deals.upload_id = judged.upload_id AND status = 'ok'
