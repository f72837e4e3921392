SELECT row_no, total_qty, coalesce(stock, 0) AS stock,
    nullif(regexp_replace(COLUMNS('product_id|product_name|category'),
        '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), ''),
    coalesce(TRY_CAST(regexp_extract(regexp_replace(price, '[元¥,\t-\r\x85\pZ]', '', 'g'),
        '^[+-]?\d{1,12}(\.\d+)?$') AS DECIMAL(24, 6)), 0) AS price
FROM price_uploads
