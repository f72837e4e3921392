WITH bare AS (
    SELECT row_no,
        nullif(regexp_replace(
            COLUMNS('order_id|order_date|customer_id|sales_region|province|city|product_id'),
            '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
        coalesce(TRY_CAST(regexp_extract(regexp_replace(qty, '[元¥,\t-\r\x85\pZ]', '', 'g'),
            '^([+-]?\d{1,12})(\.\d+)?$', 1) AS BIGINT), 0) AS qty,
        coalesce(TRY_CAST(regexp_extract(
            regexp_replace(COLUMNS('unit_price|amount'), '[元¥,\t-\r\x85\pZ]', '', 'g'),
            '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(24, 6)), 0)
    FROM channel_lines
)
SELECT * REPLACE (
    CASE WHEN order_date >= '1900' AND regexp_full_match(
            order_date, '\d{4}[-/]\d{1,2}[-/]\d{1,2}( ([01]?\d|2[0-3])(:[0-5]\d){1,2})?')
        THEN TRY_CAST(replace(split_part(order_date, ' ', 1), '/', '-') AS DATE)
    END AS order_date)
FROM bare
