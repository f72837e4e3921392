SELECT row_no, created_at, paid_at,
    nullif(regexp_replace(COLUMNS('order_id|address'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
    coalesce(TRY_CAST(regexp_extract(
        regexp_replace(COLUMNS('^(?:gross|paid|refund)$'), '[元¥,\t-\r\x85\pZ]', '', 'g'),
        '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(24, 6)), 0),
    (epoch_us(paid_at) - epoch_us(created_at)) / 1e6 AS delay_seconds
FROM retail_orders
